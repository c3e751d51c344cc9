"""Treated and control arms of a campaign, and a reproducible holdout split of its labelled clients."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count_if,
    lit,
    struct,
    when,
    xxhash64,
)

from liftwright.operators.ranking import with_rank
from liftwright.operators.reshaping import aggregate_to_rows

LABEL_COLUMNS = ("client_id", "treatment_flg", "target")

# The treatment flag of each arm. A client with any other flag belongs to neither.
ARM_FLAGS = {"treated": 1, "control": 0}

# Fraction of labelled clients held out for validation, and the seed used to select them.
VALIDATION_FRACTION = 0.3
HOLDOUT_SEED = 123


def in_arm(arm: str) -> Column:
    """Return a predicate matching labelled clients in the given arm."""
    return col("treatment_flg") == ARM_FLAGS[arm]


def in_fold(fold: str) -> Column:
    """Return a predicate matching labelled clients in the given fold (``learn`` or ``valid``)."""
    return col("fold") == fold


def with_arm(labelled_df: DataFrame) -> DataFrame:
    """Filter to treated and control clients and add the arm name as ``arm``."""
    assigned_df = labelled_df.filter(col("treatment_flg").isin(*ARM_FLAGS.values()))
    return assigned_df.withColumn(
        "arm", when(in_arm("treated"), "treated").otherwise("control")
    )


def with_fold(
    labelled_df: DataFrame,
    validation_fraction: float = VALIDATION_FRACTION,
    seed: int = HOLDOUT_SEED,
) -> DataFrame:
    """Add ``fold``: ``valid`` for exactly ``ceil(validation_fraction * n)`` clients, ``learn`` for the rest.

    Clients are ranked by a seeded hash of their id, so unlike ``randomSplit`` the result does not
    depend on row order, file layout or cluster.
    """
    ranked_df = with_rank(labelled_df, [xxhash64(lit(seed), "client_id"), "client_id"])
    is_validation = col("rank") <= ceil(col("group_size") * validation_fraction)
    return ranked_df.select(
        *labelled_df.columns,
        when(is_validation, "valid").otherwise("learn").alias("fold"),
    )


def response_per_arm(labelled_df: DataFrame) -> DataFrame:
    """Compute each arm's client count, responder count and response rate. Always returns two rows."""

    def build_arm_stats(arm: str) -> Column:
        target = when(in_arm(arm), col("target"))
        return struct(
            lit(arm).alias("arm"),
            count_if(in_arm(arm)).alias("n_clients"),
            coalesce(F.sum(target), lit(0)).alias("n_responders"),
            avg(target).alias("response_rate"),
        )

    return aggregate_to_rows(labelled_df, *map(build_arm_stats, ARM_FLAGS))


def response_per_group(labelled_df: DataFrame, group_col: Column) -> DataFrame:
    """Compute both arms' client counts and response rates, and the resulting uplift, for each group."""
    counts = [count_if(in_arm(arm)).alias(f"n_{arm}") for arm in ARM_FLAGS]
    rates = [
        avg(when(in_arm(arm), col("target"))).alias(f"{arm}_rate") for arm in ARM_FLAGS
    ]
    return (
        with_arm(labelled_df)
        .groupBy(group_col)
        .agg(*counts, *rates)
        .withColumn("uplift", rate_difference())
    )


def rate_difference() -> Column:
    """Return the treated response rate minus the control rate, or null if either is null."""
    return col("treated_rate") - col("control_rate")
