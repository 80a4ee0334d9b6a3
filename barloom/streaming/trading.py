"""End-to-end trading pipeline over a stream of bars, with open orders and PnL persisted across restarts."""

from pyspark.sql import DataFrame, SparkSession

from barloom.catalog import job
from barloom.functions.clock import to_utc_date
from barloom.functions.signals import REGIME_EXPRS
from barloom.operators.account import (
    NO_SAVED_STATE,
    extract_closes,
    extract_bar_status,
    build_checkpoint_state,
    simulate_trading,
    build_trading_days,
    with_pnl_totals,
)
from barloom.operators.bars import (
    BAR_KEY,
    HISTORY_SERIES,
    MINUTE_POLL_SERIES,
    get_minute_polls,
)
from barloom.operators.consensus import (
    CONSENSUS_INPUTS,
    CUMULATIVE_VOTE_SUMS,
    decisions,
    compute_vote_deltas,
    with_consensus,
)
from barloom.operators.groups import FOLD_STATE
from barloom.operators.relational import (
    with_columns,
    select_columns,
    union_by_name,
    aggregate_by,
)
from barloom.operators.series import running_max
from barloom.operators.votes import get_latest_votes
from barloom.rules import DEFAULT_RULES, TradingRules
from barloom.session import materialize
from barloom.sinks.output import Output
from barloom.sources.tables import read_table
from barloom.streaming.feeds import HISTORY_ROWS, publish_bars
from barloom.streaming.ordered import OrderedStream
from barloom.streaming.runner import CATCH_UP_TRIGGER, Pace, TableStream, TableWrites


class MicroBatchTrader:
    """Trades micro-batches of bars, appending to ``decisions``, ``closes`` and ``status``.

    State is stored as of each symbol's last bar: ``accounts`` holds the account state,
    and ``standing`` holds the cumulative sum of the plug-ins' vote deltas.
    """

    def __init__(
        self,
        stream: TableStream,
        weights: DataFrame,
        vote_deltas: DataFrame | None,
        rules: TradingRules,
    ):
        if rules.vote_lag:
            raise ValueError(
                "A stream acts on each bar's own votes; vote_lag is for the batch jobs"
            )
        self.weights = weights
        self.shifts = vote_deltas
        self.rules = rules
        self.decisions, self.closes, self.status = map(
            stream.appended, ("decisions", "closes", "status")
        )
        self.accounts, self.standing = (
            stream.upserted(name, HISTORY_SERIES.keys)
            for name in ("accounts", "standing")
        )

    def trade(self, bars: DataFrame, batch_id: int) -> TableWrites:
        """Trade a micro-batch of bars, which must be newer than all previously processed bars for their symbols."""
        bars = materialize(
            select_columns(
                bars, *BAR_KEY, "close_price", *CONSENSUS_INPUTS, **NO_SAVED_STATE
            )
        )
        if batch_id:
            bars = union_by_name(
                bars,
                materialize(self.accounts.as_of(batch_id - 1, bars.select("symbol"))),
            )
        bars = select_columns(
            bars, "*", day=to_utc_date("bar_ts"), is_new=f"{FOLD_STATE} IS NULL"
        )

        vote_deltas = (
            None if self.shifts is None else self._shifts_up_to(bars, batch_id)
        )
        consensus = with_consensus(bars, vote_deltas, self.weights, self.rules)
        ledger = materialize(
            simulate_trading(
                build_trading_days(consensus, "is_new", *NO_SAVED_STATE), self.rules
            )
        )
        last_bar_columns = {
            name: name for name in ("bar_ts", "close_price", "regime_id")
        }
        writes = {
            self.decisions: decisions(
                ledger.filter("is_new AND NOT ends_day"), self.rules
            ),
            self.closes: extract_closes(ledger),
            self.status: extract_bar_status(
                with_pnl_totals(HISTORY_SERIES, ledger).filter("is_new")
            ),
            self.accounts: build_checkpoint_state(
                ledger,
                HISTORY_SERIES.keys,
                "struct(bar_ts, day)",
                "final_pnl",
                **last_bar_columns,
            ),
        }
        if vote_deltas is not None:
            delta_sums = {
                column: f"sum({column})" for column in CUMULATIVE_VOTE_SUMS.values()
            }
            writes[self.standing] = aggregate_by(
                vote_deltas, HISTORY_SERIES.keys, bar_ts="max(bar_ts)", **delta_sums
            )
        return writes

    def _shifts_up_to(self, bars: DataFrame, batch_id: int) -> DataFrame:
        """Return the vote deltas up to each symbol's last bar, with earlier batches summed into one row per symbol."""
        time_ranges = aggregate_by(
            bars,
            HISTORY_SERIES.keys,
            resumed_ts="max(IF(is_new, NULL, bar_ts))",
            last_ts="max(bar_ts)",
        )
        time_ranges = materialize(time_ranges)
        # Literal bounds are pushed down to Parquet to skip deltas that no symbol needs.
        lower_bound, upper_bound = time_ranges.selectExpr(
            "IF(any(resumed_ts IS NULL), NULL, unix_micros(min(resumed_ts)))",
            "coalesce(unix_micros(max(last_ts)), 0)",
        ).first()
        vote_deltas = self.shifts.filter(f"bar_ts <= timestamp_micros({upper_bound})")
        if lower_bound is not None:
            vote_deltas = vote_deltas.filter(
                f"bar_ts > timestamp_micros({lower_bound})"
            )
        new_deltas = vote_deltas.join(time_ranges, "symbol").filter(
            "bar_ts <= last_ts AND (bar_ts <= resumed_ts) IS NOT TRUE"
        )
        previous_sums = (
            [self.standing.as_of(batch_id - 1, time_ranges.select("symbol"))]
            if batch_id
            else []
        )
        return union_by_name(new_deltas.select(*vote_deltas.columns), *previous_sums)


@job
def history_replay_stream(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    pace: Pace = CATCH_UP_TRIGGER,
    rules: TradingRules = DEFAULT_RULES,
) -> DataFrame:
    """Trade historical bars as they arrive and return the closes.

    Only rows with a positive close price that are newer than their symbol's last bar are traded, so
    closes are never retracted. Skipped rows are counted per symbol and batch in ``ignored``.
    """
    votes, weights = (
        read_table(spark, tables_dir, name)
        for name in ("expert_votes", "expert_weights")
    )
    stream = OrderedStream(spark, tables_dir, "market_history", output_dir, pace)
    vote_deltas = Output(spark).save(
        "shifts",
        compute_vote_deltas(get_latest_votes(votes), weights).sortWithinPartitions(
            "bar_ts"
        ),
    )
    trader = MicroBatchTrader(stream, weights, vote_deltas, rules)
    ignored_table = stream.appended("ignored")

    def process_batch(rows: DataFrame, batch_id: int) -> tuple[TableWrites, DataFrame]:
        new_rows = HISTORY_ROWS.scan(
            rows, newest_ts=running_max("bar_ts", before=True)
        ).filter("is_new")
        valid_bars = new_rows.filter(
            "bar_ts IS NOT NULL AND (newest_ts IS NULL OR bar_ts > newest_ts)"
        )
        ignored_counts = {
            "without_price": "count_if(bar_ts IS NULL)",
            "not_newer": "count_if(bar_ts <= newest_ts)",
        }
        high_watermarks = aggregate_by(
            rows, ["symbol"], row_id="max(row_id)", bar_ts="max(bar_ts)"
        )
        return (
            trader.trade(valid_bars, batch_id)
            | {ignored_table: aggregate_by(new_rows, ["symbol"], **ignored_counts)},
            high_watermarks,
        )

    rows = select_columns(
        with_columns(stream.rows, **REGIME_EXPRS),
        "row_id",
        "symbol",
        "close_price",
        *CONSENSUS_INPUTS,
        bar_ts="IF(close_price > 0, bar_ts, NULL)",
    )
    stream.run_in_order(rows, HISTORY_ROWS, process_batch, unique_ids=True)
    return trader.closes.read()


@job
def live_trading_run(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    pace: Pace = CATCH_UP_TRIGGER,
    rules: TradingRules = DEFAULT_RULES,
) -> DataFrame:
    """Trade the live feed's minute bars and return the closes.

    Live bars carry no regime probabilities, so the regime is always 0, and only the momentum
    expert and the guardian vote.
    """
    stream = OrderedStream(spark, tables_dir, "bars", output_dir, pace)
    trader = MicroBatchTrader(
        stream, read_table(spark, tables_dir, "expert_weights"), None, rules
    )

    def process_batch(polls: DataFrame, batch_id: int) -> tuple[TableWrites, DataFrame]:
        bars, state = publish_bars(polls)
        return (
            trader.trade(
                select_columns(bars.filter("close_price > 0"), "*", regime_id="0"),
                batch_id,
            ),
            state,
        )

    stream.run_in_order(
        get_minute_polls(stream.rows),
        MINUTE_POLL_SERIES,
        process_batch,
        unique_ids=True,
    )
    return trader.closes.read()
