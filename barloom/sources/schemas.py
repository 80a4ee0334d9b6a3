"""Input table schemas."""

from barloom.rules import REGIMES

EMA_SPANS = (10, 20, 40, 80, 160, 320)
EMA_COLUMNS = tuple(f"ema_{span}" for span in EMA_SPANS)
REGIME_PROBABILITY_COLUMNS = tuple(f"prob_regimen_{regime}" for regime in REGIMES)

# Field names as they appear in CSV deliveries and market messages. Column names are their lowercase forms.
INDICATOR_FIELDS = (
    *(f"EMA_{span}" for span in EMA_SPANS),
    "EMA_Princ",
    "EMA_Princ_Slope",
    "RSI_Val",
    "RSI_Velocidad",
    "MACD_Val",
    "DI_Plus",
    "DI_Minus",
    "ADX_Val",
    "ADX_Diff",
    "ATR_Act",
    "ATR_Rel",
    "Volumen_Relativo",
)
MARKET_FIELDS = (
    "Close_Price",
    *INDICATOR_FIELDS,
    "SL_Factor_ATR",
    *REGIME_PROBABILITY_COLUMNS,
)

INDICATOR_COLUMNS = tuple(field.lower() for field in INDICATOR_FIELDS)
MARKET_COLUMNS = tuple(field.lower() for field in MARKET_FIELDS)

TABLE_SCHEMAS = {
    "market_history": "row_id bigint, symbol string, bar_ts timestamp, "
    + ", ".join(f"{name} double" for name in MARKET_COLUMNS),
    "history_csv": "line_id bigint, symbol string, raw_line string",
    "expert_votes": (
        "vote_id bigint, symbol string, bar_ts timestamp, experto_id string, voto int, confianza double, meta string"
    ),
    "bars": (
        "poll_id bigint, symbol string, timeframe string, epoch_s bigint, open_price double, high_price double, "
        "low_price double, close_price double, tick_volume bigint, spread double"
    ),
    "ticks": "tick_id bigint, symbol string, tick_ts timestamp, bid double, ask double, received_at timestamp",
    "bus_messages": (
        "msg_id bigint, session_id bigint, symbol string, topic string, sequence_id bigint, "
        "received_at timestamp, payload string"
    ),
    "broker_replies": (
        "reply_id bigint, sent_at timestamp, request_id bigint, symbol string, magic int, order_kind string, "
        "reason string, ticket bigint, attempt int, retcode int, price double, lots double, profit double"
    ),
    "expert_weights": "regime string, experto_id string, weight double",
    "reputation_files": "version_id bigint, saved_at timestamp, matrix_json string",
    "threshold_trials": (
        "trial_id bigint, umbral_disparo double, umbral_cierre double, tp_cluster double, trailing_pct double, "
        "max_ordenes int"
    ),
    "label_trials": "trial_id bigint, ventana int, horizonte int, mult_atr double",
}
