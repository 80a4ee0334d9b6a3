"""UTC date and time expressions that are independent of the session time zone."""

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400
TIMEFRAME_SECONDS = {"M1": 60, "M15": 900}


def period_index(timestamp: str, seconds: int) -> str:
    """Return the number of whole periods of length ``seconds`` between the Unix epoch and the timestamp."""
    return f"floor(unix_seconds({timestamp}) / {seconds})"


def period_start(timestamp: str, seconds: int | str) -> str:
    return f"timestamp_seconds({period_index(timestamp, seconds)} * {seconds})"


def to_utc_date(timestamp: str) -> str:
    return f"date_from_unix_date(int({period_index(timestamp, SECONDS_PER_DAY)}))"


def format_utc_timestamp(timestamp: str) -> str:
    """Format the timestamp as ``yyyy-MM-dd HH:mm:ss`` in UTC."""
    return f"string(timestampadd(SECOND, unix_seconds({timestamp}), TIMESTAMP_NTZ '1970-01-01 00:00:00'))"


def week_start(date: str) -> str:
    """Return the Monday on or before the date."""
    return f"date_sub({date}, weekday({date}))"
