"""Checkpointing for long jobs, so that intermediate results survive executor loss."""

from pyspark.sql import DataFrame

from liftwright.session import default_settings
from liftwright.sources.storage import materialize

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# By default an Arrow batch can reach 64 MB, and both the JVM and the Python worker hold several copies of it.
SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20)}


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared storage and let Spark clean up its upstream shuffle files.

    Those files are never read again, so peak disk usage is that of the largest step, not the sum of all steps.
    """
    with default_settings(
        df.sparkSession, _SHUFFLE_CLEANUP_CONF | SMALL_ARROW_BATCH_CONF
    ):
        return materialize(df.select("*"))
