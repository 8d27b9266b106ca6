"""UTC date and timestamp helpers that are independent of the session and system time zones."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    format_string,
    lit,
    pmod,
    timestamp_micros,
    unix_millis,
    unix_seconds,
    when,
)

SECONDS_PER_DAY = 86_400
_TAG_PREFIX = "load-at-"
_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_ZONED_TIME = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} UTC\z"


def as_utc(moment: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC."""
    return moment.astimezone(UTC) if moment.tzinfo else moment.replace(tzinfo=UTC)


def timestamp_literal(moment: datetime) -> Column:
    return timestamp_micros(lit((as_utc(moment) - _EPOCH) // timedelta(microseconds=1)))


def format_timestamp(moment: datetime) -> str:
    return as_utc(moment).strftime("%Y-%m-%d %H:%M:%S")


def date_created_column(now: datetime, style: str = "timestamp") -> Column:
    """Build a document's ``date_created`` column as a ``timestamp``, ``text`` or epoch ``millis``."""
    styles = {
        "timestamp": timestamp_literal(now),
        "text": lit(format_timestamp(now)),
        "millis": unix_millis(timestamp_literal(now)),
    }
    if style not in styles:
        raise ValueError(f"style must be one of {sorted(styles)}, not {style!r}")
    return styles[style].alias("date_created")


def load_tag_at(moment: datetime) -> str:
    """Return the default tag for an untagged load. These tags sort chronologically."""
    return _TAG_PREFIX + as_utc(moment).isoformat(timespec="milliseconds").replace(
        "+00:00", "Z"
    )


def load_tag_column(moment: Column | str) -> Column:
    """Build the same tag as :func:`load_tag_at` from a timestamp column."""
    millis_of_day = pmod(unix_millis(moment), lit(SECONDS_PER_DAY * 1000))
    time_parts = (
        floor(millis_of_day / unit) % 60 for unit in (3_600_000, 60_000, 1000)
    )
    formatted_time = format_string(
        "T%02d:%02d:%02d.%03dZ", *time_parts, millis_of_day % 1000
    )
    return concat(lit(_TAG_PREFIX), utc_date(moment).cast("string"), formatted_time)


def parse_utc_timestamp(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd HH:mm:ss UTC`` string, returning null if the format or timestamp is invalid."""
    return when(text.rlike(_ZONED_TIME), text.try_cast("timestamp"))


def utc_date(moment: Column | str) -> Column:
    return date_from_unix_date(
        floor(unix_seconds(moment) / SECONDS_PER_DAY).cast("int")
    )
