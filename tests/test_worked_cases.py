"""Hand-computed edge cases for jobs that are otherwise tested only against their reference SQL."""

import math

import pytest

from barloom.catalog import get_all_jobs
from barloom.sources.schemas import EMA_COLUMNS
from tests.made_up import history_from_closes
from tests.support import Tables


def with_columns(rows: list[dict], columns: dict[str, list]) -> list[dict]:
    return [
        row | dict(zip(columns, values))
        for row, *values in zip(rows, *columns.values())
    ]


def history(**columns: list) -> dict:
    return {
        "market_history": with_columns(history_from_closes({"A": [100] * 50}), columns)
    }


def make_poll_tables(**columns: list) -> dict:
    base_bar = {
        "symbol": "A",
        "timeframe": "M1",
        "high_price": 11,
        "low_price": 9,
        "close_price": 10,
        "tick_volume": 1,
    }
    rows = [
        base_bar | {"poll_id": minute, "epoch_s": 60 * minute} for minute in range(6000)
    ]
    return {"bars": with_columns(rows, columns)}


def votes(*vote_specs: tuple, **weights: float) -> dict:
    bars = history_from_closes({"A": [100, 100]})
    rows = [
        bars[bar_index]
        | {
            "vote_id": vote_id,
            "experto_id": expert,
            "voto": vote,
            "confianza": confidence,
        }
        for vote_id, (bar_index, expert, vote, confidence) in enumerate(vote_specs)
    ]
    weights = [
        {"regime": "0", "experto_id": expert, "weight": weight}
        for expert, weight in weights.items()
    ]
    return {"market_history": bars, "expert_votes": rows, "expert_weights": weights}


# Over two bars, an EMA with span s weights the second bar by (s + 1) / 2s: 11/20, 13/24, 15/28, 21/40 and 27/52.
CASES = {
    "ema_fan": (
        make_poll_tables(close_price=[10, 30]),
        {"ema_10": [10, 21], "ema_princ_slope": [None, 10.5]},
    ),
    "macd_line": (
        make_poll_tables(close_price=[10, 322]),
        {"macd_val": [0, 169 - 162]},
    ),
    "rsi_velocity": (
        make_poll_tables(close_price=[10, 9, 10]),
        {"rsi_val": [0, 0, 1500 / 28], "rsi_velocidad": [None, 0, 1500 / 28]},
    ),
    "true_range_atr": (
        make_poll_tables(high_price=[11, 1], low_price=[9, -20], close_price=[10, 0]),
        {"true_range": [2, 30], "atr_act": [2, 17], "atr_rel": [0.2, None]},
    ),
    "adx_dmi": (
        make_poll_tables(high_price=[11, 39], low_price=[9, 9]),
        {"di_plus": [0, 1500 / 17], "di_minus": [0, 0], "adx_val": [0, 1500 / 28]},
    ),
    "relative_volume": (
        make_poll_tables(tick_volume=[0] * 20 + [7, 7]),
        {"volumen_relativo": [None] * 20 + [20, 10]},
    ),
    "cost_veto": (
        make_poll_tables(spread=[0.2, None, 0.200001]),
        {"spread": [0.200001]},
    ),
    "latest_bars": (
        make_poll_tables(epoch_s=[60, 0, 60], close_price=[1, 2, 3]),
        {"close_price": [2, 3], "bars_back": [1, 0]},
    ),
    "htf_context_join": (
        make_poll_tables(
            timeframe=["M15", "M1", "M1", "M1"],
            epoch_s=[0, 780, 840, 864_000],
            close_price=[5, 1, 1, 1],
        ),
        {"htf_close": [None, 5, 5]},
    ),
    "regime_pulses": (
        history(
            close_price=[1, 0, 1],
            prob_regimen_2=[0.4, 1, None],
            prob_regimen_5=[0.4, 0, None],
        ),
        {"regime_id": [2, 0], "confidence": [0.4, 0]},
    ),
    "noise_gate": (
        history(prob_regimen_5=[1, 1, 0, 0], atr_rel=[0.0008, 0.00149, 0.0015, None]),
        {
            "noise_limit": [0.0008, 0.0015, 0.0015, 0.0008],
            "is_stable": [False, True, False, True],
        },
    ),
    "momentum_votes": (
        history(
            close_price=[1, 2, 3, 4, 3],
            adx_val=[99, 25, 26.5, 30, 27.5],
            rsi_val=[60, 60, 60, 50, 49],
        ),
        {"voto": [0, 0, 1, 0, -1], "confianza": [0, 0, 0.26, 0, 0.28]},
    ),
    "regime_consistency": (
        history(prob_regimen_1=[0, 1, 0, 0], prob_regimen_2=[0, 0, 1, 1]),
        {
            "stability_index": [1, 0.5, 1 / 3, 0.5],
            "run_bars": [1, 1, 1, 2],
            "is_erratic": [False, False, True, False],
        },
    ),
    "regime_clarity": (
        history(prob_regimen_0=[0.65, 0.5, 0], prob_regimen_3=[None, 0.5, 0]),
        {
            "entropy": [0, math.log(2), None],
            "is_clear": [False] * 3,
            "is_weak": [False, False, True],
        },
    ),
    "normalized_sensors": (
        history(rsi_velocidad=[None] * 43 + [1, 3, None]),
        {"z_rsi_velocity": [None] * 44 + [1, None]},
    ),
    "fan_structure": (
        history(
            **{name: [105 - index, 90, None] for index, name in enumerate(EMA_COLUMNS)},
            ema_princ_slope=[1, -1, 0],
        ),
        {
            "fan_status": ["expanded_bullish", "tangled", None],
            "expansion_ratio": [0.05, 0, None],
            "slope_angle": [45, -45, 0],
            "confluence": ["flat", "pullback", None],
        },
    ),
    "structure_breaks": (
        history(close_price=[5] * 16 + [6] * 17),
        {"structure": ["up"], "new_low": [6]},
    ),
    "trend_energy": (
        history(adx_diff=[1, 2, 2, 3], macd_val=[0, 1, -1, None], ema_10=[1, 2, 2, 1]),
        {
            "ignition": [False, True, False, True],
            "macd_cross": [0, 1, -1, 0],
            "resonance": [False, True, False, False],
        },
    ),
    "momentum_divergence": (
        history(close_price=[5] * 30 + [6, 7, 7], rsi_val=[0] * 29 + [70, 69, 69, 1]),
        {"kind": ["bearish"], "rsi_diverges": [True], "macd_diverges": [False]},
    ),
    "effort_turbulence": (
        history(
            close_price=[1, 1.1, 1.3],
            atr_act=[0.1] * 3,
            volumen_relativo=[0.5] * 3,
            atr_rel=[1, 2, 3.3],
        ),
        {
            "hollow_move": [False, False, True],
            "turbulence": [None, 2, 2.2],
            "is_turbulent": [False, False, True],
        },
    ),
    "order_intents": (
        votes(
            (0, "a", 1, 0.75),
            (1, "b", 1, 1),
            (1, "b", -1, 0.5),
            (1, "a", -1, 0.5),
            (1, "c", 1, 0.2),
        ),
        {"side": ["SELL"], "excitation": [-0.8], "experts": [["a", "b"]]},
    ),
    "trade_decisions": (
        votes((0, "a", -1, 0), (1, "b", -1, 0), a=0.25, b=1e-6),
        {"side": ["BUY"], "consenso": [0.75]},
    ),
    "atr_stops": (
        votes()
        | history(
            close_price=[100, 97.5, 97, 96],
            atr_act=[2, 1, 0, 1],
            sl_factor_atr=[1.5, 2, 1, None],
        ),
        {
            "stop_distance": [3, 2, None, None],
            "stop_price": [97, 95.5, None, None],
            "hit_price": [97, *[None] * 3],
        },
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_job_matches_hand_computed_values(spark, default_sizes, tmp_path, name):
    tables, expected = CASES[name]
    actual = (
        get_all_jobs()[name](spark, Tables.create(tmp_path, **tables).path)
        .toArrow()
        .sort_by("bar_ts")
        .to_pydict()
    )
    for column, values in expected.items():
        assert actual[column] == values or actual[column] == pytest.approx(
            values
        ), column


def test_oscillators_retain_history_when_flat_prices_span_block_boundary(
    spark, default_sizes, tmp_path
):
    closes = (
        [1000.0 + minute % 7 * 50 for minute in range(3200)]
        + [1000.0] * 1000
        + [1001.0, 1000.5]
    )
    tables = Tables.create(
        tmp_path,
        **make_poll_tables(high_price=closes, low_price=closes, close_price=closes),
    )
    actual = (
        get_all_jobs()["indicator_table"](spark, tables.path)
        .toArrow()
        .sort_by("bar_ts")
        .to_pydict()
    )
    gain_sum = loss_sum = dx_sum = weight_sum = 0.0
    for bar_index, (prev_close, close) in enumerate(zip([closes[0], *closes], closes)):
        gain_sum, loss_sum = gain_sum * 13 / 15 + max(
            close - prev_close, 0
        ), loss_sum * 13 / 15 + max(prev_close - close, 0)
        weight_sum = weight_sum * 13 / 15 + 1
        di_plus, di_minus = (
            100 * move / (gain_sum + loss_sum + 1e-9 * weight_sum)
            for move in (gain_sum, loss_sum)
        )
        dx_sum = dx_sum * 13 / 15 + 100 * abs(di_plus - di_minus) / (
            di_plus + di_minus + 1e-9
        )
        expected = (
            100 - 100 / (1 + gain_sum / (loss_sum + 1e-9 * weight_sum)),
            (gain_sum + loss_sum) / weight_sum,
            dx_sum / weight_sum,
        )
        assert [
            actual[name][bar_index] for name in ("rsi_val", "atr_act", "adx_val")
        ] == pytest.approx(expected, abs=1e-9)
