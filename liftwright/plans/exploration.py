"""Jobs that profile the purchase data's distributions to help decide which measures need a log transform."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from liftwright.functions.numeric import STABLE_DECIMALS, safe_log
from liftwright.operators.distributions import (
    Distributions,
    binned_density,
    value_counts,
)
from liftwright.operators.profiling import count_positive_values, estimate_percentiles
from liftwright.operators.rollups import (
    TRANSACTION_KEY,
    prepare_client_lines,
    count_lines,
    sum_line_counters,
    aggregate_transaction_measure,
)
from liftwright.session import run_concurrently
from liftwright.sources.schemas import PURCHASE_MEASURES
from liftwright.sources.storage import resolve_output_dir, read_table, store

# Measures whose distributions are computed at line level rather than transaction level.
LINE_MEASURES = (
    "express_points_received",
    "regular_points_spent",
    "express_points_spent",
    "trn_sum_from_iss",
)

_GRANTED = "express_points_received"


def exploration_report(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Summarise all eight distributions and write their histograms and density curves.

    Also writes the frequency table of express points received.
    """
    folder = resolve_output_dir(spark, output_dir, "exploration")
    purchases = read_table(spark, data_dir, "purchases")
    client_series = {
        **_raw_and_log_series("n_lines", "lines_per_client", "log_lines_per_client"),
        **_raw_and_log_series("min_basket", "min_basket", "log_min_basket"),
    }
    counts = value_counts(
        _aggregate_client_totals(purchases), client_series
    ).unionByName(value_counts(purchases, _line_series()))
    distributions = Distributions(counts)
    points_counts = distributions.counts.filter(
        col("series") == _GRANTED
    ).withColumnRenamed("value", _GRANTED)
    writes = {
        "histograms": lambda: store(distributions.histogram(), f"{folder}/histograms"),
        "densities": lambda: store(distributions.density(), f"{folder}/densities"),
        "frequency": lambda: store(
            count_positive_values(points_counts, _GRANTED, "count"),
            f"{folder}/express_points",
        ),
    }
    run_concurrently(spark, writes)
    return distributions.summary()


def express_points_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the positive amounts of express points received by descending frequency."""
    return count_positive_values(read_table(spark, data_dir, "purchases"), _GRANTED)


def activity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin clients by their purchase line count, raw and log-transformed."""
    return _activity_distributions(spark, data_dir).histogram()


def activity_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute kernel density estimates of purchase lines per client, raw and log-transformed."""
    return _activity_distributions(spark, data_dir).density()


def min_basket_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin clients by their minimum transaction total, raw and log-transformed."""
    return _min_basket_distributions(spark, data_dir).histogram()


def min_basket_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute kernel density estimates of the minimum transaction total per client, raw and log-transformed."""
    return _min_basket_distributions(spark, data_dir).density()


def measure_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin all lines by express points received, points spent and the amount that earned points."""
    return _measure_distributions(spark, data_dir).histogram()


def measure_densities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute line-level kernel density estimates of three points columns and the amount that earned points."""
    return _measure_distributions(spark, data_dir).density()


def approx_measure_densities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the line-level density curves accurately enough for plotting, regardless of cardinality."""
    return binned_density(read_table(spark, data_dir, "purchases"), _line_series())


def approx_measure_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of every purchase measure in one scan, without a sort."""
    return estimate_percentiles(
        read_table(spark, data_dir, "purchases"), PURCHASE_MEASURES
    )


def _activity_distributions(spark: SparkSession, data_dir: str) -> Distributions:
    clients = count_lines(
        prepare_client_lines(read_table(spark, data_dir, "purchases"))
    )
    return Distributions(value_counts(clients, _raw_and_log_series("n_lines")))


def _min_basket_distributions(spark: SparkSession, data_dir: str) -> Distributions:
    clients = _aggregate_client_totals(read_table(spark, data_dir, "purchases"))
    return Distributions(value_counts(clients, _raw_and_log_series("min_basket")))


def _measure_distributions(spark: SparkSession, data_dir: str) -> Distributions:
    return Distributions(
        value_counts(read_table(spark, data_dir, "purchases"), _line_series())
    )


def _aggregate_client_totals(purchases: DataFrame) -> DataFrame:
    """Compute each client's line count and minimum transaction total."""
    total = aggregate_transaction_measure(
        "purchase_sum", only=col("transaction_id").isNotNull()
    )
    transactions = (
        prepare_client_lines(purchases)
        .groupBy(*TRANSACTION_KEY)
        .agg(*sum_line_counters(), total.alias("total"))
    )
    min_total = F.round(F.min("total"), STABLE_DECIMALS)
    return transactions.groupBy("client_id").agg(
        *sum_line_counters(), min_total.alias("min_basket")
    )


def _raw_and_log_series(
    column: str, raw: str = "raw", logged: str = "log"
) -> dict[str, Column]:
    return {raw: col(column), logged: safe_log(col(column))}


def _line_series() -> dict[str, Column]:
    return {name: col(name) for name in LINE_MEASURES}
