"""Message bus topics and JSON payload serialization and deserialization."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame

from barloom.functions.literals import text
from barloom.operators.relational import with_columns_evaluated_once, select_columns
from barloom.sources.schemas import MARKET_FIELDS

# Topic names.
MARKET = "market_data_stream"
PULSE = "brain_raw_pulse"
NOISE = "vestibular_perception"
VOTE = "expert_votes_stream"
CONSENSUS = "brain_consensus_state"
DECISION = "brain_decision"
STATUS = "homeostasis_status"
RESULT = "reporte_operativa"

# Topics that are expected to receive a message for every bar.
MONITORED_TOPICS = (MARKET, PULSE, NOISE, CONSENSUS, STATUS)

# Payload schema for each topic.
TOPIC_FIELDS = {
    MARKET: {"Timestamp": "string", **dict.fromkeys(MARKET_FIELDS, "double")},
    PULSE: {
        "Timestamp": "string",
        "Close_Price": "double",
        "regime_id": "int",
        "confidence": "double",
    },
    NOISE: {
        "Timestamp": "string",
        "noise_level": "double",
        "is_stable": "boolean",
        "action_potential": "double",
    },
    VOTE: {
        "Timestamp": "string",
        "experto_id": "string",
        "voto": "int",
        "confianza": "double",
        "meta": "string",
    },
    CONSENSUS: {
        "Timestamp": "string",
        "regime_id": "int",
        "Close_Price": "double",
        "consenso_actual": "double",
    },
    DECISION: {
        "Timestamp": "string",
        "action": "string",
        "price_at_entry": "double",
        "regime": "int",
        "consenso": "double",
        "reason": "string",
    },
    STATUS: {
        "Timestamp": "string",
        "open_orders": "int",
        "floating_pnl": "double",
        "daily_pnl": "double",
        "total_pnl": "double",
    },
    RESULT: {
        "win": "boolean",
        "regimen": "int",
        "final_pnl": "double",
        "razon": "string",
        "status": "string",
        "ticket": "bigint",
        "action": "string",
        "price": "double",
        "volume": "double",
    },
}

ENVELOPE_COLUMNS = (
    "msg_id",
    "session_id",
    "symbol",
    "topic",
    "sequence_id",
    "received_at",
)

_FIELD_TYPES = {
    field: data_type
    for fields in TOPIC_FIELDS.values()
    for field, data_type in fields.items()
}
_JSON_OBJECT_START_PATTERN = r"\A\s*\{"
_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)
# Variant types accepted for each column type.
_VARIANT_TYPES = {
    "string": "'STRING'",
    "boolean": "'BOOLEAN'",
    "int": "'BIGINT'",
    "bigint": "'BIGINT'",
    "double": "'BIGINT', 'DECIMAL', 'DOUBLE'",
}


def column_name(field: str) -> str:
    """Return the column name for a payload field."""
    return "market_time" if field == "Timestamp" else field.lower()


def topic_predicate(topics: Collection[str]) -> str:
    return f"topic IN ({', '.join(map(text, topics))})"


def decode(
    messages_df: DataFrame, fields_by_topic: Mapping[str, Collection[str]]
) -> DataFrame:
    """Replace the payload with ``is_readable`` and one column per field in ``fields_by_topic``."""
    fields = dict.fromkeys(
        field for fields in fields_by_topic.values() for field in fields
    )
    return extract_fields(parse_messages(messages_df, fields), fields_by_topic)


def parse_messages(
    messages_df: DataFrame, fields: Collection[str] = tuple(_FIELD_TYPES)
) -> DataFrame:
    """Parse the payload's ``fields`` into ``body`` and add ``is_readable``, true if it is exactly one JSON object.

    Spark's parsers stop after the first JSON value, so the payload is wrapped in an array with a
    sentinel (``_seal``). Finding the sentinel in second position rules out trailing content.
    ``try_parse_json`` rejects duplicate keys, so those rare payloads fall back to the slower ``from_json``,
    which keeps the last value. The fallback parses each field separately so that a duplicate key
    nested in one field does not affect the others.
    """
    wrapped_payload = (
        """concat('[', payload, ',{"_seal":', string(xxhash64(payload)), '}]')"""
    )
    quoted_names = [f"`{field}`" for field in (*fields, "_seal")]
    field_exprs = (
        f"from_json(sealed, 'array<struct<{name} variant>>', {_STRICT_JSON_OPTIONS}).{name}"
        for name in quoted_names
    )
    zipped_expr = (
        f"arrays_zip({', '.join(f'coalesce({expr}, array())' for expr in field_exprs)})"
    )
    fallback_expr = f"to_variant_object(CAST({zipped_expr} AS array<struct<{', '.join(f'{name} variant' for name in quoted_names)}>>))"
    body_expr = f"coalesce(try_parse_json(sealed), IF(json_array_length(sealed) = 2, {fallback_expr}, NULL))"
    parsed_df = with_columns_evaluated_once(
        select_columns(messages_df, "*", sealed=wrapped_payload), body=body_expr
    ).drop("sealed")
    has_sentinel = "try_variant_get(body, '$[1]._seal', 'bigint') = xxhash64(payload)"
    return select_columns(
        parsed_df,
        "*",
        is_readable=f"(payload RLIKE {text(_JSON_OBJECT_START_PATTERN)} AND {has_sentinel}) IS TRUE",
    )


def extract_fields(
    parsed_df: DataFrame, fields_by_topic: Mapping[str, Collection[str]]
) -> DataFrame:
    """Replace the ``payload`` and ``body`` of parsed messages with typed columns.

    A column is null if its field is not requested for the row's topic, or if the value is
    missing, null, of the wrong type or out of range. Mismatched types are not coerced.
    """
    typed_exprs, finite_exprs = {}, {}
    for field in dict.fromkeys(
        field for fields in fields_by_topic.values() for field in fields
    ):
        value_expr = f"variant_get(body, '$[0].{field}')"
        data_type = _FIELD_TYPES[field]
        should_extract = f"{topic_predicate([topic for topic in fields_by_topic if field in fields_by_topic[topic]])} AND is_readable"
        has_valid_type = f"substring(schema_of_variant({value_expr}), 1, 7) IN ({_VARIANT_TYPES[data_type]})"
        name = column_name(field)
        typed_exprs[name] = (
            f"IF({should_extract} AND {has_valid_type}, try_cast({value_expr} AS {data_type}), NULL)"
        )
        finite_exprs[name] = (
            f"IF(abs({name}) < double('Infinity'), {name}, NULL)"
            if data_type == "double"
            else name
        )
    passthrough_columns = parsed_df.drop("payload", "body").columns
    return select_columns(
        select_columns(parsed_df, *passthrough_columns, **typed_exprs),
        *passthrough_columns,
        **finite_exprs,
    )


def payload(**fields: str) -> str:
    """Return SQL that serializes the given expressions as a JSON object, omitting nulls."""
    struct_args = ", ".join(f"'{field}', {expr}" for field, expr in fields.items())
    return f"to_json(named_struct({struct_args}), map('ignoreNullFields', 'true'))"


def build_replies(
    rows: DataFrame, topic: str, columns: Collection[str], /, **fields: str
) -> DataFrame:
    """Build one message on ``topic`` per row, reusing the envelope of the triggering message.

    The payload contains the ``columns`` that are in the topic's schema, plus any extra ``fields``
    given as SQL expressions. The result follows the bus message schema, so downstream jobs can
    consume it, and also includes the typed ``columns``.
    """
    fields = {
        field: column_name(field)
        for field in TOPIC_FIELDS[topic]
        if column_name(field) in columns
    } | fields
    envelope = [
        f"{text(topic)} AS topic" if name == "topic" else name
        for name in ENVELOPE_COLUMNS
    ]
    return rows.selectExpr(*envelope, f"{payload(**fields)} AS payload", *columns)
