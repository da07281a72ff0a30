"""SQL expressions for timezone-naive timestamps. None of them depends on the session time zone."""

from datetime import datetime, timedelta

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Durations in seconds. A month is a twelfth of the mean Gregorian year.
SECONDS_PER_DAY = 86_400
SECONDS_PER_MONTH = 2_629_746
SECONDS_PER_YEAR = 12 * SECONDS_PER_MONTH

# Sentinel for a missing timestamp in epoch-second comparisons: earlier than any value TIME_FORMAT can represent.
MIN_TIME_SENTINEL = -(10**11)

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def parse_timestamp(text: str) -> str:
    """Parse text strictly as ``TIME_FORMAT``, returning null if invalid. A plain cast would accept other formats."""
    return f"if({text} RLIKE r'{_TIMESTAMP_PATTERN}', try_cast({text} AS timestamp_ntz), NULL)"


def to_epoch_seconds(timestamp: str) -> str:
    """Convert a timestamp to whole seconds since the Unix epoch."""
    return f"CAST({timestamp} - {_EPOCH} AS bigint)"


def parse_epoch_seconds(text: str) -> str:
    return to_epoch_seconds(parse_timestamp(text))


def from_epoch_seconds(seconds: str) -> str:
    """Convert seconds since the Unix epoch to a timestamp."""
    return f"({_EPOCH} + INTERVAL 1 SECOND * ({seconds}))"


def datetime_to_epoch_seconds(timestamp: datetime) -> int:
    """Convert a naive datetime to whole seconds since the Unix epoch."""
    return (timestamp - datetime(1970, 1, 1)) // timedelta(seconds=1)
