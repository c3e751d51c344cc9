"""Skew-aware partitioning that lets several per-client aggregations share one shuffle.

Grouping lines by product barely reduces the row count, and each further rollup towards client level shuffles those
rows again. Once the data is partitioned by client, none of these steps needs its own shuffle. The few clients too large
for one partition are aggregated separately in stages, so one client or transaction may still hold any share of the rows.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

# Target number of lines per task, small enough to fit in memory.
LINES_PER_TASK = 500_000

# Clients with more lines than this are treated as skewed and are not colocated in one partition.
LARGE_CLIENT_LINES = 100_000

# Cap on the large client ids collected to the driver. The line threshold scales with the input to stay within it.
MAX_LARGE_CLIENTS = 100_000


@dataclass(frozen=True)
class ClientLayout:
    """Partitioning plan: the partition count (``tasks``) and the ids of clients too ``large`` for one partition."""

    tasks: int
    large: tuple[str, ...]

    @classmethod
    def measure(cls, lines_df: DataFrame) -> "ClientLayout":
        """Compute the layout from per-client line counts. Reads only ``client_id``, which must not be null."""
        counts_df = lines_df.groupBy("client_id").count()
        total_lines = lines_df.count()
        threshold = max(LARGE_CLIENT_LINES, total_lines // MAX_LARGE_CLIENTS)
        large_clients = (
            dict(counts_df.filter(col("count") > threshold).collect())
            if total_lines > threshold
            else {}
        )
        colocated_lines = total_lines - sum(large_clients.values())
        parallelism = min(
            lines_df.sparkSession.sparkContext.defaultParallelism,
            10 * colocated_lines // LINES_PER_TASK,
        )
        return cls(
            max(2, parallelism, math.ceil(colocated_lines / LINES_PER_TASK)),
            tuple(sorted(large_clients)),
        )

    def gathered(self, df: DataFrame) -> DataFrame:
        """Exclude the large clients and repartition the remaining rows by client."""
        return df.filter(~self._is_large()).repartition(self.tasks, "client_id")

    def scattered(self, df: DataFrame) -> DataFrame:
        """Return the rows of the large clients without repartitioning them."""
        return df.filter(self._is_large())

    def dealt(self, df: DataFrame, key: str) -> DataFrame:
        """Repartition all rows by client, salting large clients with ``key`` to spread them across partitions."""
        if not self.large:
            return self.gathered(df)
        return df.repartition(self.tasks, "client_id", when(self._is_large(), col(key)))

    def _is_large(self) -> Column:
        return col("client_id").isin(*self.large) if self.large else lit(False)
