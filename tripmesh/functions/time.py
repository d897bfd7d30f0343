"""SQL expressions for parsing start times, bucketing them and formatting local time labels.

All timestamps use `timestamp_ntz`, so results are independent of the session time zone.
"""

from dataclasses import dataclass

from tripmesh.functions.sql import literal

_ISO_TIME_PATTERN = r"^ *((?!0000)\d{4}-\d\d-\d\d[ T](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?)(?:Z|[+-]\d\d:\d\d)? *\z"
_LABEL_PATTERN = r"^\d{4}-\d\d-\d\d (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{6})?[+-](?:[01]\d|2[0-3]):[0-5]\d\z"

# No parseable timestamp precedes the bucket origin, so integer division always rounds down.
_ORIGIN = "TIMESTAMP_NTZ'0001-01-01 00:00:00'"
_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


@dataclass(frozen=True)
class TimeBucketing:
    """Settings and SQL expression builders for parsing, bucketing and formatting start times.

    Attributes:
        minutes: Bucket length in minutes; must be a divisor of 60.
        zone: Time zone used for labels, local dates and local hours.
        pattern: Spark datetime pattern for start times that are not in ISO format.
        keep_subsecond: Preserve fractional seconds in the bucket, for compatibility with some older matrices.
    """

    minutes: int = 15
    zone: str = "US/Pacific"
    pattern: str | None = None
    keep_subsecond: bool = False

    def __post_init__(self) -> None:
        if self.minutes <= 0 or 60 % self.minutes:
            raise ValueError(
                f"an interval must divide the hour, got {self.minutes} minutes"
            )

    @property
    def interval(self) -> str:
        """The bucket length as a SQL interval literal."""
        return f"INTERVAL {self.minutes} MINUTES"

    def parse(self, text: str) -> str:
        """Parse a timestamp string as UTC, ignoring any offset suffix. Invalid input yields null."""
        if self.pattern is None:
            return f"try_cast(regexp_extract({text}, r'{_ISO_TIME_PATTERN}', 1) AS timestamp_ntz)"
        return _timestamp_to_utc_ntz(
            f"try_to_timestamp(trim({text}) || ' Z', {literal(self.pattern + ' X')})"
        )

    def bucket(self, utc_ts: str) -> str:
        """Floor a timestamp to the start of its bucket."""
        floored = f"{_ORIGIN} + (({utc_ts} - {_ORIGIN}) div {self.interval}) * {self.interval}"
        if self.keep_subsecond:
            floored += f" + (({utc_ts} - {_ORIGIN}) div INTERVAL 1 MICROSECOND) % 1000000 * INTERVAL 1 MICROSECOND"
        return f"({floored})"

    def start_bucket(self) -> str:
        """Parse and bucket a leg's `start_time`."""
        return self.bucket(self.parse("start_time"))

    def local(self, utc_ts: str) -> str:
        """Convert a UTC timestamp to local time."""
        # Unlike convert_timezone, from_utc_timestamp resolves the time zone once rather than per row.
        return _timestamp_to_utc_ntz(
            f"from_utc_timestamp({_utc_ntz_to_timestamp(utc_ts)}, {literal(self.zone)})"
        )

    def local_date(self, utc_ts: str) -> str:
        """Return the local date of a UTC timestamp."""
        return f"CAST({self.local(utc_ts)} AS date)"

    def local_hour(self, utc_ts: str) -> str:
        """Return the local hour (0 to 23) of a UTC timestamp."""
        return f"hour({self.local(utc_ts)})"

    def slot(self, local_ts: str) -> str:
        """Return the zero-based bucket index of a local timestamp within its day, by wall-clock time."""
        return f"int((hour({local_ts}) * 60 + minute({local_ts})) div {self.minutes})"

    def offset_minutes(self, utc_ts: str) -> str:
        """Return the local UTC offset in minutes at the given timestamp."""
        return f"int(({self.local(utc_ts)} - {utc_ts}) div INTERVAL 1 MINUTE)"

    def label(self, utc_ts: str) -> str:
        """Format a label like '2022-11-06 01:30:00-07:00'. The offset disambiguates the repeated hour when DST ends."""
        # to_csv is the only formatter that accepts a time zone other than the session's.
        fraction = ".SSSSSS" if self.keep_subsecond else ""
        options = f"map('timestampFormat', 'yyyy-MM-dd HH:mm:ss{fraction}xxx', 'timeZone', {literal(self.zone)})"
        formatted = f"IF({utc_ts} IS NULL, NULL, to_csv(struct({_utc_ntz_to_timestamp(utc_ts)}), {options}))"
        return f"replace({formatted}, '.000000', '')" if fraction else formatted


PACIFIC_BUCKETING = TimeBucketing()


def label_to_utc(label: str, any_clock: bool = False) -> str:
    """Convert a bucket label to a UTC timestamp by applying its offset. Invalid labels yield null.

    Args:
        any_clock: Also accept fractional seconds and year 0, which only a non-default `TimeBucketing` or a
            placeholder date produces.
    """
    minutes = f"(int(substr({label}, -5, 2)) * 60 + int(right({label}, 2)))"
    offset = f"IF(substr({label}, -6, 1) = '-', -1, 1) * {minutes} * INTERVAL 1 MINUTE"
    strict_check = (
        ""
        if any_clock
        else f" AND length({label}) = 25 AND NOT startswith({label}, '0000')"
    )
    local_ts = f"try_cast(left({label}, length({label}) - 6) AS timestamp_ntz)"
    return f"IF({label} RLIKE r'{_LABEL_PATTERN}'{strict_check}, {local_ts} - {offset}, NULL)"


def day_type(local_date: str) -> str:
    """Classify a date as 'weekend' (Saturday or Sunday) or 'weekday'."""
    return f"IF(weekday({local_date}) >= 5, 'weekend', 'weekday')"


def _utc_ntz_to_timestamp(utc_ts: str) -> str:
    return f"timestamp_micros(({utc_ts} - {_EPOCH}) div INTERVAL 1 MICROSECOND)"


def _timestamp_to_utc_ntz(timestamp: str) -> str:
    return f"({_EPOCH} + unix_micros({timestamp}) * INTERVAL 1 MICROSECOND)"
