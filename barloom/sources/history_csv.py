"""Parse market history CSV lines: a timestamp and 27 numeric fields, split on every comma."""

from pyspark.sql import DataFrame

from barloom.functions.literals import text
from barloom.operators.relational import (
    with_columns_evaluated_once,
    with_columns,
    select_columns,
)
from barloom.session import materialize
from barloom.sources.schemas import MARKET_COLUMNS

_HEADER_PATTERN = r"\A *Timestamp *(,|\z)"
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
)
_NUMBER_PATTERN = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
_NUMERIC_ROW_PATTERN = rf"\A[^,]*+(?:, *+(?:{_NUMBER_PATTERN})?+ *+)*+\z"


def parse_lines(
    lines_df: DataFrame, store: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Return the parsed valid rows and the rejected lines with their ``fault``, skipping blanks and headers.

    Spark's CSV reader is too permissive here: it accepts NaN and infinity as numbers and does not
    report rejection reasons. Set ``store`` to materialize the parsed lines so both results share one scan.
    """
    data_lines_df = lines_df.filter(
        f"trim(raw_line) != '' AND raw_line NOT RLIKE {text(_HEADER_PATTERN)}"
    )
    timestamp_expr = f"IF(trim(cells[0]) RLIKE {text(_TIMESTAMP_PATTERN)}, try_cast(trim(cells[0]) || 'Z' AS TIMESTAMP), NULL)"
    numbers_expr = "transform(slice(cells, 2, size(cells)), cell -> try_cast(nullif(trim(cell), '') AS DOUBLE))"
    split_df = select_columns(data_lines_df, "*", cells="split(raw_line, ',')")
    parsed_df = select_columns(
        with_columns_evaluated_once(
            split_df, time=timestamp_expr, numbers=numbers_expr
        ),
        "*",
        fault=f"""CASE
            WHEN size(numbers) != {len(MARKET_COLUMNS)} THEN 'cell_count'
            WHEN time IS NULL THEN 'bad_time'
            WHEN raw_line NOT RLIKE {text(_NUMERIC_ROW_PATTERN)}
              OR greatest(array_max(numbers), -array_min(numbers)) = double('Infinity') THEN 'bad_number'
        END""",
    )
    if store:
        parsed_df = materialize(
            with_columns(
                parsed_df.drop("cells"), raw_line="IF(fault IS NULL, NULL, raw_line)"
            )
        )
    value_exprs = {
        name: f"get(numbers, {index})" for index, name in enumerate(MARKET_COLUMNS)
    }
    valid_df = select_columns(
        parsed_df.filter("fault IS NULL"),
        "line_id",
        "symbol",
        bar_ts="time",
        **value_exprs,
    )
    return valid_df, parsed_df.filter("fault IS NOT NULL").selectExpr(
        "line_id", "symbol", "fault", "raw_line"
    )
