"""Parse the ``service_month`` string column, which may contain malformed values."""

from pyspark.sql import Column
from pyspark.sql.functions import col, format_string, lit, nullif, regexp_extract, when

UNKNOWN_PERIOD = "unknown"

# The entire string must match: a four-digit year, a hyphen and a one- or two-digit month.
_YEAR_MONTH_PATTERN = r"\A([0-9]{4})-(0?[1-9]|1[0-2])\z"


def _extract_date_part(group: int) -> Column:
    digits = regexp_extract("service_month", _YEAR_MONTH_PATTERN, group)
    return nullif(digits, lit("")).cast("int")


def year_of_service() -> Column:
    """Extract the year from ``service_month``, or null if it is malformed."""
    return _extract_date_part(1)


def month_of_service() -> Column:
    """Extract the month (1 to 12) from ``service_month``, or null if it is malformed."""
    return _extract_date_part(2)


def service_period() -> Column:
    """Format ``service_month`` as ``yyyy-MM``, or return ``UNKNOWN_PERIOD`` if null or malformed."""
    period = format_string("%04d-%02d", year_of_service(), month_of_service())
    return when(col("service_month").rlike(_YEAR_MONTH_PATTERN), period).otherwise(
        UNKNOWN_PERIOD
    )
