"""The 13 features derived from the cardholder table alone."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from liftwright.functions.dates import CALENDAR_PARTS, epoch_seconds
from liftwright.functions.numeric import indicator

GENDERS = ("M", "F", "U")

# Sentinel for a missing date, in epoch seconds. It is far below any real timestamp, so a single
# tree split can isolate the clients who never redeemed.
MISSING_EPOCH = -9223372036.854776


def gender_group() -> Column:
    """Return the gender if it exactly matches a known code, otherwise ``other``."""
    return when(col("gender").isin(*GENDERS), col("gender")).otherwise("other")


def build_card_features(
    cardholders: DataFrame, missing_epoch: float | None = MISSING_EPOCH
) -> DataFrame:
    """Build gender flags, age, issue and redeem dates (epoch seconds and calendar parts) and the delay between them.

    Missing timestamps are filled with ``missing_epoch``. If it is None, the timestamp and the delay are 0 instead.
    """
    dates = {event: col(f"first_{event}_date") for event in ("issue", "redeem")}
    times = {
        event: coalesce(epoch_seconds(date), lit(missing_epoch))
        for event, date in dates.items()
    }
    return cardholders.select(
        "client_id",
        *[
            indicator(col("gender"), gender).alias(f"gender_{gender}")
            for gender in GENDERS
        ],
        coalesce("age", lit(0)).alias("age"),
        *[
            coalesce(time, lit(0.0)).alias(f"first_{event}_time")
            for event, time in times.items()
        ],
        coalesce(times["redeem"] - times["issue"], lit(0.0)).alias(
            "issue_redeem_delay"
        ),
        *[
            extract_part(date).alias(f"first_{event}_{part}")
            for event, date in dates.items()
            for part, extract_part in CALENDAR_PARTS.items()
        ],
    )
