"""Live quote pipeline: validate raw ticks, finalize minute bars and trade on them.

Lateness is measured against a per-symbol high-water mark, the latest timestamp of the symbol's valid
ticks. Spark's watermark is global across keys, so it would drop ticks from a symbol that lags the others.

The pipeline runs as two streaming queries. The first processes every tick and spreads a high-volume
symbol over many tasks. The second keeps each symbol's indicators and account in Spark's state store
and processes one row per minute.
"""

import json
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from barloom.catalog import job
from barloom.functions.amounts import round_to_cents
from barloom.functions.clock import TIMEFRAME_SECONDS, period_start
from barloom.functions.signals import (
    DEFAULT_NOISE_THRESHOLD,
    NEUTRAL_RSI,
    ADX_TREND_THRESHOLD,
    decision_direction,
    direction_to_side,
)
from barloom.operators.account import CLOSE_SCHEMA, extract_closes
from barloom.operators.bars import (
    BAR_KEY,
    INDICATOR_INPUTS,
    RANGE_COLUMNS,
    TICK_BAR_AGGREGATES,
    TICK_BAR_PRICES,
    build_partial_minute_bars,
    get_latest_polled_bars,
)
from barloom.operators.consensus import build_consensus_lookup, decisions
from barloom.operators.relational import (
    with_columns,
    select_columns,
    union_by_name,
    aggregate_by,
)
from barloom.operators.running import RunningIndicators, compute_indicator_states
from barloom.operators.series import arrival_series, running_max
from barloom.rules import DEFAULT_RULES, TradingRules
from barloom.session import materialize
from barloom.sinks.output import Output
from barloom.sources.gateway import IS_VALID_TICK
from barloom.sources.schemas import INDICATOR_COLUMNS
from barloom.sources.tables import read_table, stream_files
from barloom.streaming.clusters import BarAccount
from barloom.streaming.ordered import OrderedStream
from barloom.streaming.runner import (
    CATCH_UP_TRIGGER,
    Pace,
    StreamOutput,
    TableWrites,
    union_with_stored_rows,
)

TICKS = arrival_series("symbol", "tick_id")

_SECONDS_PER_MINUTE = TIMEFRAME_SECONDS["M1"]
_TICK_STATUSES = ("accepted", "late", "unsound")
_PRICE_COLUMNS = ("open_price", *RANGE_COLUMNS, "spread")
_PNL_COLUMNS = ("floating_pnl", "daily_pnl", "total_pnl")
_BAR_COLUMNS = ("symbol", *_PRICE_COLUMNS, "tick_volume")
_BAR_FIELDS = (
    f"symbol string, {' double, '.join(_PRICE_COLUMNS)} double, tick_volume bigint"
)
_METRIC_FIELDS = ", ".join(
    f"{name} double"
    for name in (*INDICATOR_COLUMNS, "vote_sum", "consenso", *_PNL_COLUMNS)
)
_LEDGER_SCHEMA = f"{_BAR_FIELDS}, at bigint, {_METRIC_FIELDS}, open_orders int, razon string, {CLOSE_SCHEMA}"
_TRADING_STATE_SCHEMA = "backfilled_to bigint, indicators string, account string"


@job
def late_tick_stream(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    pace: Pace = CATCH_UP_TRIGGER,
    grace_seconds: int = 120,
) -> DataFrame:
    """Deduplicate ticks, writing valid, on-time ones to ``clean`` and the rest to ``set_aside`` with a reason.

    A tick is late if it is more than ``grace_seconds`` behind its symbol's high-water mark, which takes
    one state row per symbol. The result counts each minute's ticks by status and flags whether the
    minute is ``sealed``, meaning too far behind the high-water mark to accept more ticks.
    """
    stream = OrderedStream(spark, tables_dir, "ticks", output_dir, pace)
    clean_table, rejected_table, counts_table = map(
        stream.appended, ("clean", "set_aside", "tallies")
    )
    minute_expr = period_start("tick_ts", _SECONDS_PER_MINUTE)
    minute_key = ("symbol", "minute_ts")
    count_exprs = {
        **{status: f"count_if(reason = '{status}')" for status in _TICK_STATUSES},
        "repeats": "sum(copies - 1)",
    }

    def process_batch(batch: DataFrame, _: int) -> tuple[TableWrites, DataFrame]:
        ticks = materialize(
            select_columns(
                _classify_ticks(batch, grace_seconds), "*", minute_ts=minute_expr
            )
        )
        writes = {
            clean_table: ticks.where("reason = 'accepted'").select(
                *stream.rows.columns
            ),
            rejected_table: ticks.where("reason != 'accepted'").select(
                *stream.rows.columns, "reason"
            ),
            counts_table: aggregate_by(ticks, minute_key, **count_exprs),
        }
        return writes, _get_high_water_marks(batch)

    stream.run_in_order(
        _with_valid_timestamp(stream.rows), TICKS, process_batch, count_copies=True
    )
    partial_counts = [counts_table.read()]
    if stream.passed.folder.exists():
        partial_counts.append(
            select_columns(
                stream.passed.read(), "symbol", minute_ts=minute_expr, repeats="1L"
            )
        )
    minute_counts = aggregate_by(
        union_by_name(*partial_counts),
        minute_key,
        **{name: f"coalesce(sum({name}), 0)" for name in count_exprs},
    )
    is_finalized = f"({_is_minute_finalized('minute_ts', grace_seconds)}) IS TRUE"
    return select_columns(
        minute_counts.join(stream.memory(TICKS).read(), "symbol"),
        *minute_key,
        *count_exprs,
        sealed=is_finalized,
    )


@job
def quote_trading_run(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    pace: Pace = CATCH_UP_TRIGGER,
    grace_seconds: int = 120,
    rules: TradingRules = DEFAULT_RULES,
) -> DataFrame:
    """Trade on minute bars built from live quotes, with indicators seeded from the polled bars.

    The first run computes each symbol's ``backfill`` state from its polled minute bars. Each later minute
    is written to ``bars`` with its 18 indicators once finalized, and its trading results to ``decisions``,
    ``closes`` and ``status``. The regime is always 0, and only the momentum and guardian experts vote.
    """
    consensus_lookup = build_consensus_lookup(
        read_table(spark, tables_dir, "expert_weights"), rules
    )
    trading_output = StreamOutput(spark, output_dir, pace)
    bars_table, decisions_table, closes_table, status_table = map(
        trading_output.appended, ("bars", "decisions", "closes", "status")
    )
    tick_stream = OrderedStream(
        spark, tables_dir, "ticks", (trading_output.output.folder / "ticks").path, pace
    )
    finalized_table = tick_stream.appended("sealed")
    pending_table = tick_stream.upserted("unsealed", ["symbol"])
    backfill = _build_backfill_stream(spark, tables_dir, trading_output.output)

    def finalize_bars(batch: DataFrame, batch_id: int) -> tuple[TableWrites, DataFrame]:
        partial_bars = build_partial_minute_bars(
            _classify_ticks(batch, grace_seconds).where("reason = 'accepted'")
        )
        minute_bars = materialize(
            aggregate_by(
                union_with_stored_rows(partial_bars, batch_id, pending_table),
                BAR_KEY,
                **TICK_BAR_AGGREGATES,
            )
        )
        bars_with_max_ts = minute_bars.join(
            aggregate_by(minute_bars, ["symbol"], sound_ts="max(last_tick.tick_ts)"),
            "symbol",
        )
        is_finalized = _is_minute_finalized("bar_ts", grace_seconds)
        writes = {
            finalized_table: with_columns(
                bars_with_max_ts.where(is_finalized), **TICK_BAR_PRICES
            ).select("bar_ts", *_BAR_COLUMNS),
            pending_table: bars_with_max_ts.where(f"NOT {is_finalized}").drop(
                "sound_ts"
            ),
        }
        return writes, _get_high_water_marks(batch)

    def build_trading_writes(batch: DataFrame, _: int) -> TableWrites:
        rounded_pnl = {name: round_to_cents(name) for name in _PNL_COLUMNS}
        ledger = materialize(
            with_columns(
                batch, bar_ts="timestamp_micros(at)", regime_id="0", **rounded_pnl
            ).drop("at")
        )
        return {
            bars_table: with_columns(
                ledger, side=direction_to_side(decision_direction(rules))
            ).drop("opened_at", "first_direction", "orders"),
            decisions_table: decisions(ledger, rules),
            closes_table: extract_closes(ledger),
            status_table: ledger.select(*BAR_KEY, "open_orders", *_PNL_COLUMNS),
        }

    def start_bar_query() -> StreamingQuery:
        return tick_stream.start_in_order(
            _with_valid_timestamp(tick_stream.rows.drop("received_at")),
            TICKS,
            finalize_bars,
            cheap_to_read=True,
        )

    def start_trading_query() -> StreamingQuery:
        minute_bars = stream_files(
            spark,
            f"{finalized_table.folder.path}/batch=*",
            f"bar_ts timestamp, {_BAR_FIELDS}",
        )
        bars_by_symbol = (
            with_columns(union_by_name(minute_bars, backfill), at="unix_micros(bar_ts)")
            .drop("bar_ts")
            .groupBy("symbol")
        )
        update_state = partial(_update_trading_state, consensus_lookup, rules)
        timeout_conf = GroupStateTimeout.NoTimeout
        return trading_output.start(
            bars_by_symbol.applyInPandasWithState(
                update_state,
                _LEDGER_SCHEMA,
                _TRADING_STATE_SCHEMA,
                "append",
                timeout_conf,
            ),
            build_trading_writes,
        )

    pace.run_chain(start_bar_query, start_trading_query)
    signal_columns = (
        "ema_320",
        "rsi_val",
        "adx_val",
        "atr_rel",
        "volumen_relativo",
        "vote_sum",
        "consenso",
    )
    trade_columns = ("side", "razon", "final_pnl", "open_orders", "total_pnl")
    return bars_table.read().select(
        *BAR_KEY, "close_price", "tick_volume", *signal_columns, *trade_columns
    )


def _with_valid_timestamp(ticks: DataFrame) -> DataFrame:
    return select_columns(ticks, "*", sound_ts=f"IF({IS_VALID_TICK}, tick_ts, NULL)")


def _get_high_water_marks(ticks: DataFrame) -> DataFrame:
    return aggregate_by(
        ticks, ["symbol"], tick_id="max(tick_id)", sound_ts="max(sound_ts)"
    )


def _classify_ticks(ticks: DataFrame, grace_seconds: int) -> DataFrame:
    """Return the new ticks with a ``reason`` column set to one of ``_TICK_STATUSES``."""
    reason_expr = f"""CASE WHEN sound_ts IS NULL THEN 'unsound'
                      WHEN tick_ts < clock - INTERVAL {grace_seconds} SECONDS THEN 'late' ELSE 'accepted' END"""
    return select_columns(
        TICKS.scan(ticks, clock=running_max("sound_ts")).where("is_new"),
        "*",
        reason=reason_expr,
    )


def _is_minute_finalized(minute_column: str, grace_seconds: int) -> str:
    return f"(sound_ts >= {minute_column} + INTERVAL {_SECONDS_PER_MINUTE + grace_seconds} SECONDS)"


def _build_backfill_stream(
    spark: SparkSession, tables_dir: str, output: Output
) -> DataFrame:
    """Stream each symbol's indicator state after its polled minute bars, in the first micro-batch only."""
    if not output.has("backfill"):
        polls = read_table(spark, tables_dir, "bars").where("timeframe = 'M1'")
        output.save(
            "backfill",
            compute_indicator_states(get_latest_polled_bars(polls, *INDICATOR_INPUTS)),
        )
    return stream_files(
        spark,
        output.current("backfill").path,
        "symbol string, bar_ts timestamp, indicators string",
    )


def _update_trading_state(
    cases: np.ndarray,
    rules: TradingRules,
    _: tuple,
    frames: Iterable[pd.DataFrame],
    state: GroupState,
) -> Iterator[pd.DataFrame]:
    """Compute indicators and both votes for a symbol's newly finalized bars, then update its account."""
    rows = pd.concat(frames).sort_values("at")
    backfilled_to, indicators_json, account_json = state.getOption or (None, "{}", "{}")
    for backfill_row in rows[rows["indicators"].notna()].itertuples():
        backfilled_to = backfill_row.at
        indicators_json = backfill_row.indicators
    indicators = RunningIndicators(**json.loads(indicators_json))
    account = BarAccount()
    vars(account).update(json.loads(account_json))

    bars = rows if backfilled_to is None else rows[rows["at"] > backfilled_to]
    if len(bars):
        price_directions = np.sign(
            np.diff(
                bars["close_price"],
                prepend=indicators.prices.get("close_price", np.nan),
            )
        )
        signals = indicators.extend(bars)
        has_momentum = (signals["adx_val"] > ADX_TREND_THRESHOLD) & (
            price_directions == np.sign(signals["rsi_val"] - NEUTRAL_RSI)
        )
        is_stable = signals["atr_rel"] < DEFAULT_NOISE_THRESHOLD
        vote_sum, consensus, direction = cases[
            np.where(has_momentum, price_directions, 0).astype(int) + 1,
            is_stable.astype(int),
        ].T
        bar_arrays = {name: bars[name].to_numpy() for name in (*_BAR_COLUMNS, "at")}
        trades = account.trade(
            rules,
            bar_arrays["at"],
            bar_arrays["close_price"],
            consensus,
            direction.astype(int),
        )
        yield pd.DataFrame(
            bar_arrays
            | signals
            | {"vote_sum": vote_sum, "consenso": consensus}
            | trades
        )
    state.update(
        (backfilled_to, json.dumps(vars(indicators)), json.dumps(vars(account)))
    )
