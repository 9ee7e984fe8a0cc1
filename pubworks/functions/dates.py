"""Date and year expressions, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    date_from_unix_date,
    floor,
    lit,
    regexp_extract,
    split_part,
    unix_seconds,
    when,
)

_SECONDS_PER_DAY = 86_400


def parse_date(text: Column) -> Column:
    """Parse `2021-03-09`, `3/9/2021` or `2021`; return null for other formats or invalid dates."""
    month, day, year = (split_part(text, lit("/"), lit(part)) for part in (1, 2, 3))
    reordered = concat_ws("-", year, month, day)
    iso = when(text.rlike(r"\A[0-9]{4}(-[0-9]{2}-[0-9]{2})?\z"), text).when(
        text.rlike(r"\A[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"), reordered
    )
    return when(~iso.startswith("0000"), iso.try_cast("date"))


def parse_year(text: Column) -> Column:
    """Parse a four-digit year with an optional `.0`; return null for other text or year 0."""
    return regexp_extract(text, r"\A(?!0000)([0-9]{4})(\.0)?\z", 1).try_cast("int")


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )
