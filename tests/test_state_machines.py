"""Check the vectorized streaming kernels against reference implementations across arbitrary batch boundaries."""

import json
import random
from itertools import pairwise

import numpy as np
import pandas as pd
import pytest

from barloom.operators.running import RunningIndicators
from barloom.rules import DEFAULT_RULES
from barloom.sources.schemas import INDICATOR_COLUMNS
from barloom.streaming.clusters import BarAccount
from tests.made_up import MINUTE, START
from tests.plain.indicators import last_bar
from tests.plain.trading import cents, trade


def split_into_random_batches(
    rng: random.Random, rows: list[dict]
) -> list[pd.DataFrame]:
    boundaries = sorted({0, 1, len(rows), *rng.sample(range(len(rows)), 12)})
    return [pd.DataFrame(rows[start:end]) for start, end in pairwise(boundaries)]


@pytest.mark.parametrize(
    ("swing", "fickleness"), [(0.1, 0.002), (20, 0.05), (900, 0.1), (5, 0.9)]
)
def test_vectorized_account_matches_bar_by_bar_reference(swing, fickleness):
    rng = random.Random(1)
    bars = []
    price = 90_000.0
    consensus = 1.0
    for minute in range(4000):
        price = round(price + rng.gauss(0, swing), 2)
        consensus = (
            rng.choice([-1, -0.5, 0, 0.2837, 0.75])
            if rng.random() < fickleness
            else consensus
        )
        bar = {
            "symbol": "A",
            "bar_ts": START + minute * MINUTE,
            "close_price": price,
            "regime_id": 0,
        }
        bars.append(
            bar
            | {
                "at": int(bar["bar_ts"].timestamp()) * 10**6,
                "vote_sum": consensus,
                "consenso": consensus,
            }
        )

    state_json, ledgers = "{}", []
    for batch in split_into_random_batches(rng, bars):
        account = BarAccount()
        signals = np.sign(batch["vote_sum"]).astype(int) * (
            batch["vote_sum"].abs() >= 0.75
        )
        vars(account).update(json.loads(state_json))
        columns = map(
            np.array, (batch["at"], batch["close_price"], batch["consenso"], signals)
        )
        ledgers.append(pd.DataFrame(account.trade(DEFAULT_RULES, *columns)))
        state_json = json.dumps(vars(account))
    ledger, (closes, statuses) = pd.concat(ledgers), trade(bars)
    for name in ("razon", "orders", "final_pnl"):
        assert ledger.dropna()[name].tolist() == [close[name] for close in closes]
    for name in ("open_orders", "floating_pnl", "daily_pnl", "total_pnl"):
        assert list(map(cents, ledger[name].tolist())) == [
            status[name] for status in statuses
        ]
    assert (ledger["daily_pnl"].min() <= DEFAULT_RULES.daily_loss_limit) == (
        swing == 900
    )


def test_running_indicators_match_full_recomputation():
    rng, bars = random.Random(2), []
    for minute in range(120):
        low, close, high = sorted(rng.choice([99, 100, 100.5, 103]) for _ in range(3))
        prices = {"low_price": low, "close_price": close, "high_price": high}
        bars.append(
            prices
            | {"symbol": "A", "epoch_s": 60 * minute, "tick_volume": rng.randint(1, 9)}
        )

    state_json, batch_results = "{}", []
    for batch in split_into_random_batches(rng, bars):
        indicators = RunningIndicators(**json.loads(state_json))
        batch_results.append(pd.DataFrame(indicators.extend(batch)))
        state_json = json.dumps(vars(indicators))
    expected = pd.DataFrame(last_bar(bars[: index + 1]) for index in range(len(bars)))
    assert np.allclose(
        pd.concat(batch_results)[list(INDICATOR_COLUMNS)],
        expected[list(INDICATOR_COLUMNS)],
        atol=1e-10,
        equal_nan=True,
    )
