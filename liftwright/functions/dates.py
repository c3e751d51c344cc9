"""Expressions for timezone-naive timestamps, all independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import col, dayofmonth, lit, month, year

# Start of the recent ("last month") window used by all ``last_`` features.
RECENT_CUTOFF = datetime(2019, 2, 18)

CALENDAR_PARTS = {"day": dayofmonth, "month": month, "year": year}


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal. Plain ``lit`` would interpret the value in the system time zone."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def epoch_seconds(timestamp: Column) -> Column:
    """Return fractional seconds since the Unix epoch, interpreting the timestamp as UTC."""
    return (
        (timestamp - timestamp_ntz_literal(datetime(1970, 1, 1)))
        .cast("decimal(19, 6)")
        .cast("double")
    )


def is_recent(cutoff: datetime = RECENT_CUTOFF) -> Column:
    """Return whether a purchase line's timestamp is at or after the cutoff, or null if it is missing."""
    return col("transaction_datetime") >= timestamp_ntz_literal(cutoff)


def format_run_timestamp(run_time: datetime) -> str:
    """Format the run time at hourly precision for use in output names."""
    return run_time.strftime("%Y-%m-%d-%H")
