"""Parquet tables updated in batches, used by the streaming and incremental jobs.

Each batch is written once to its own directory and becomes visible only after it is committed. A job
that fails midway can therefore replay a batch without losing or duplicating rows. Each table supports
only one writer at a time.
"""

from collections import defaultdict
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from liftwright.operators.filters import bloom_semi_join
from liftwright.operators.ranking import get_first_row_per_group
from liftwright.sources.storage import (
    list_directory,
    list_committed_tables,
    create_small_dataframe,
    store,
)

_BATCH, _BUCKET = "batch", "key_bucket"


class AppendOnlyTable:
    """An append-only table stored as numbered batches."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path
        self.schema = schema

    def batches(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        return sorted(
            int(name.removeprefix(f"{_BATCH}="))
            for name in list_committed_tables(self.spark, self.path)
        )

    def append(self, df: DataFrame, batch: int) -> None:
        """Append a batch unless it is already committed."""
        if batch not in self.batches():
            store(df.select(*self.schema.names), self.folder(batch))

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, or all committed batches by default."""
        return self.read_folders(
            [
                self.folder(batch)
                for batch in (self.batches() if batch_ids is None else batch_ids)
            ]
        )

    def read_folders(self, paths: Sequence[str]) -> DataFrame:
        """Read the given directories, or return an empty DataFrame if there are none."""
        if not paths:
            return create_small_dataframe(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def read_numbered(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read one or more batches, including the ``batch`` partition column."""
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*map(self.folder, batch_ids))

    def folder(self, batch: int) -> str:
        """Return the directory path of a batch."""
        return f"{self.path}/{_BATCH}={batch}"


class KeyedTable:
    """A merge-on-read table with one current row per non-null key.

    A batch stores only changed rows, so write cost scales with batch size rather than table size. Once more
    than ``max_pending`` batches accumulate, they are compacted into snapshots. Snapshots are hash-partitioned
    on the first key column into ``buckets`` buckets, and only buckets with changes are rewritten. The bucket
    count must stay the same for the lifetime of the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        max_pending: int = 8,
        buckets: int = 256,
    ):
        self.spark = spark
        self.keys = list(keys)
        self.max_pending = max_pending
        self._bucket = pmod(xxhash64(keys[0]), lit(buckets))
        self._snapshots = AppendOnlyTable(spark, f"{path}/snapshots", schema)
        self._changes = AppendOnlyTable(spark, f"{path}/changes", schema)

    def next_batch(self) -> int:
        """Return the ID following the last committed batch, or 0 for a new table."""
        return max(self._changes.batches(), default=-1) + 1

    def upsert(self, df: DataFrame, batch: int | None = None) -> None:
        """Upsert ``df``, which must have at most one row per key. Replaying a batch ID is a no-op."""
        next_batch_id = self.next_batch()
        if batch is None or batch >= next_batch_id:
            self._changes.append(df, next_batch_id if batch is None else batch)
            if len(self._pending()) > self.max_pending:
                self.compact()

    def compact(self) -> None:
        """Compact pending batches into new snapshots of the affected buckets: plain Parquet with one row per key."""
        if pending_ids := self._pending():
            snapshot_paths = self._settled(touched_by=self._changes.read(pending_ids))
            merged_df = self._merge(
                snapshot_paths, pending_ids, lambda df: df
            ).withColumn(_BUCKET, self._bucket)
            store(
                merged_df.hint("rebalance", _BUCKET),
                self._snapshots.folder(pending_ids[-1]),
                [_BUCKET],
            )

    def read(self, touched_by: DataFrame | None = None) -> DataFrame:
        """Return the current row for each key.

        With ``touched_by``, keep only rows whose first key column matches that DataFrame, plus all rows for any
        Bloom filter false positives. Other buckets are pruned, and other rows are dropped before any shuffle.
        """

        def prefilter(df: DataFrame) -> DataFrame:
            return (
                df
                if touched_by is None
                else bloom_semi_join(df, touched_by, self.keys[0])
            )

        return self._merge(self._settled(touched_by), self._pending(), prefilter)

    def changed_in(self, batch: int) -> DataFrame:
        """Return the rows written by a committed batch."""
        return self._changes.read([batch])

    def superseded(self) -> list[str]:
        """List the directories that are no longer read and that a retention job may delete."""
        compacted_ids = set(self._changes.batches()[:-1]) - set(self._pending())
        older_snapshots = [
            path for versions in self._versions().values() for path in versions[:-1]
        ]
        return [*map(self._changes.folder, sorted(compacted_ids)), *older_snapshots]

    def _merge(
        self,
        base_paths: list[str],
        pending_ids: list[int],
        prefilter: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        if pending_ids and not base_paths:
            base_paths = [self._changes.folder(pending_ids[0])]
            pending_ids = pending_ids[1:]
        base = prefilter(self._snapshots.read_folders(base_paths))
        if not pending_ids:
            return base
        changes = prefilter(self._changes.read_numbered(pending_ids))
        # The latest batch needs no deduplication. Keep it a plain scan: Spark 4.1 can misplan a join
        # on a union in which every input is partitioned by the key.
        current = prefilter(self._changes.read(pending_ids[-1:])).unionByName(
            base.join(changes, self.keys, "left_anti")
        )
        if len(pending_ids) == 1:
            return current
        older = get_first_row_per_group(changes, self.keys, [desc(_BATCH)]).filter(
            col(_BATCH) < pending_ids[-1]
        )
        return current.unionByName(older.drop(_BATCH))

    def _pending(self) -> list[int]:
        last_compacted_id = max(self._snapshots.batches(), default=-1)
        return [batch for batch in self._changes.batches() if batch > last_compacted_id]

    def _settled(self, touched_by: DataFrame | None) -> list[str]:
        """Return the latest snapshot path per bucket, limited to the buckets of ``touched_by`` if given."""
        versions = self._versions()
        if versions and touched_by is not None:
            affected_buckets = {
                bucket
                for (bucket,) in touched_by.select(self._bucket).distinct().collect()
            }
            return [versions[bucket][-1] for bucket in affected_buckets & set(versions)]
        return [paths[-1] for paths in versions.values()]

    def _versions(self) -> dict[int, list[str]]:
        """Map each bucket to its snapshot paths, oldest first."""
        versions = defaultdict(list)
        for snapshot_dir in map(self._snapshots.folder, self._snapshots.batches()):
            for name in list_directory(self.spark, snapshot_dir):
                if name.startswith(f"{_BUCKET}="):
                    versions[int(name.removeprefix(f"{_BUCKET}="))].append(
                        f"{snapshot_dir}/{name}"
                    )
        return versions
