"""Date and local timestamp helpers. All results are independent of the session time zone."""

from datetime import date, datetime

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql.functions import (
    convert_timezone,
    date_format,
    day,
    explode,
    hour,
    lit,
    make_timestamp_ntz,
    month,
    sequence,
    timestamp_add,
    trunc,
    unix_date,
    when,
    year,
)

from leadledger.schemas import TIMESTAMP_NTZ

_EPOCH = datetime(1970, 1, 1)
_SECONDS_PER_DAY = 86_400


def timestamp_ntz_literal(moment: datetime) -> Column:
    """Create a TIMESTAMP_NTZ literal. ``F.lit`` would interpret it in the system time zone."""
    return lit(moment.isoformat(" ")).cast(TIMESTAMP_NTZ)


def in_time_range(moment: Column, start: datetime, end: datetime) -> Column:
    """Check whether a local timestamp is in the half-open interval ``[start, end)``."""
    return (moment >= timestamp_ntz_literal(start)) & (
        moment < timestamp_ntz_literal(end)
    )


def epoch_bounds(start: datetime, end: datetime) -> tuple[int, int]:
    """Return bounds in epoch seconds that cover a local time range in any time zone."""
    low, high = (int((moment - _EPOCH).total_seconds()) for moment in (start, end))
    return low - _SECONDS_PER_DAY, high + _SECONDS_PER_DAY


def epoch_to_local(seconds: Column, time_zone: str) -> Column:
    """Convert epoch seconds to local time in ``time_zone``; return null outside years 1 to 9999."""
    valid_seconds = when(
        seconds.between(*epoch_bounds(datetime.min, datetime.max)), seconds
    )
    utc_ts = timestamp_add("SECOND", valid_seconds, timestamp_ntz_literal(_EPOCH))
    local_ts = convert_timezone(lit("UTC"), lit(time_zone), utc_ts)
    return when(year(local_ts).between(1, 9999), local_ts)


def hour_start(moment: Column | str) -> Column:
    """Truncate a local timestamp to the hour. ``date_trunc`` would use the session time zone."""
    parts = (year(moment), month(moment), day(moment), hour(moment))
    return make_timestamp_ntz(*parts, lit(0), lit(0))


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")


def year_month(date_col: Column | str) -> Column:
    """Format a date as yyyy-MM."""
    return date_format(date_col, "yyyy-MM")


def calendar_columns(date_col: str) -> list[str]:
    """Return the calendar attributes that dashboards group by, as SQL usable in a view."""
    return [
        f"year({date_col}) AS year",
        f"month({date_col}) AS month",
        f"trunc({date_col}, 'month') AS month_start",
        f"date_format({date_col}, 'yyyy-MM') AS year_month",
        f"quarter({date_col}) AS quarter",
    ]


def explode_date_range(start: Column | date, end: Column | date) -> Column:
    """Generate one row per date from ``start`` to ``end`` inclusive; none if ``end`` is earlier."""
    start, end = lit(start), lit(end)
    return explode(when(start <= end, sequence(start, end)))


def daily_window(date_col: str, *partition_cols: Column | str) -> WindowSpec:
    """Build a window over daily rows whose range frames are measured in calendar days.

    With one row per partition key and day, partition size is bounded by the number of days.
    """
    return Window.partitionBy(*partition_cols).orderBy(unix_date(date_col))
