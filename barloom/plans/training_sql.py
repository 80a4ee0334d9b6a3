"""DuckDB reference query used by the tests to verify the forward labels."""

from barloom.plans.perception_sql import HISTORY_BARS


def _label_expr(forward_return: str, threshold: str) -> str:
    return f"(CASE WHEN {forward_return} > {threshold} THEN 1 WHEN {forward_return} < -{threshold} THEN 2 ELSE 0 END)::TINYINT"


FORWARD_LABELS = f"""
    SELECT symbol, bar_ts,
        (lead(close_price, 3) OVER series - close_price) / close_price AS return_3,
        (lead(close_price, 15) OVER series - close_price) / close_price AS return_15,
        {_label_expr("return_15", "0.001")} AS label_fixed,
        {_label_expr("return_15", "1.5 * atr_rel")} AS label_atr,
        {_label_expr("return_3", "2.274 * atr_rel")} AS label_fast
    FROM ({HISTORY_BARS})
    WINDOW series AS (PARTITION BY symbol ORDER BY n)
"""
