"""The stored cardholder register, maintained by upserts from the cardholder feed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from liftwright.sources.batched_tables import KeyedTable
from liftwright.sources.feeds import check_cardholders
from liftwright.sources.schemas import REJECTED_LINES_SCHEMA
from liftwright.sources.storage import materialize


class CardholderRegister:
    """A table with one row per client, initialised from ``cardholders`` when the directory is new.

    Each row stores its source ``line_id`` and is only overwritten by a later line. Merges are
    therefore idempotent and independent of file order.
    """

    def __init__(self, cardholders: DataFrame, folder: str):
        spark = cardholders.sparkSession
        initial_df = cardholders.withColumns(
            {"line_id": lit(None).cast("long"), "status": lit("kept")}
        )
        self.quarantine = KeyedTable(
            spark, f"{folder}/quarantine", REJECTED_LINES_SCHEMA, ["line_id"]
        )
        self._clients = KeyedTable(
            spark, f"{folder}/clients", initial_df.schema, ["client_id"]
        )
        self._clients.upsert(initial_df, batch=0)

    def merge(self, feed: DataFrame, batch: int | None = None) -> None:
        """Upsert the latest valid record for each client and quarantine the rejected lines.

        Any changes are written under the ID ``batch``, which defaults to the next batch ID.
        """
        is_newer = col("stored_line").isNull() | (col("line_id") > col("stored_line"))
        status = when(col("status").isin("kept", "updated"), "updated").otherwise(
            "inserted"
        )
        with check_cardholders(
            feed.dropDuplicates(["line_id"])
        ).cached() as checked_feed:
            self.quarantine.upsert(checked_feed.rejected())
            existing_clients = self._clients.read(touched_by=checked_feed.good())
            stored_versions = existing_clients.select(
                "client_id", col("line_id").alias("stored_line"), "status"
            )
            changes = materialize(
                checked_feed.latest()
                .join(stored_versions, "client_id", "left")
                .filter(is_newer)
            )
        if not changes.isEmpty():
            self._clients.upsert(changes.withColumn("status", status), batch)

    def read(self, touched_by: DataFrame | None = None) -> DataFrame:
        """Return the register, with each client's ``status``: ``kept``, ``updated`` or ``inserted``.

        ``touched_by`` filters the result as in ``KeyedTable.read``.
        """
        return self._clients.read(touched_by).drop("line_id")

    def next_batch(self) -> int:
        """Return the ID following the last batch that changed a client."""
        return self._clients.next_batch()

    def changed_in(self, batch: int) -> DataFrame:
        """Return the clients inserted or updated by a committed batch."""
        return self._clients.changed_in(batch).drop("line_id")
