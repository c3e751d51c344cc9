"""Persisted feature tables, updated incrementally from incoming feed files."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from liftwright.features.catalog import SELECTED_FEATURES
from liftwright.features.shopping import (
    basket_sums,
    build_blocks_from_sums,
    product_sums,
)
from liftwright.features.table import join_feature_blocks
from liftwright.functions.dates import RECENT_CUTOFF
from liftwright.operators.client_layout import ClientLayout
from liftwright.operators.filters import bloom_semi_join
from liftwright.operators.gathered_products import NARROW_ROW_CONF
from liftwright.operators.rollups import prepare_client_lines
from liftwright.session import default_settings, run_concurrently
from liftwright.sources.batched_tables import AppendOnlyTable, KeyedTable
from liftwright.sources.feeds import check_purchases
from liftwright.sources.register import CardholderRegister
from liftwright.sources.schemas import DELIVERED_PURCHASES_SCHEMA, REJECTED_LINES_SCHEMA
from liftwright.sources.storage import record_or_validate_settings

_GRAIN_AGGREGATORS = {"basket_sums": basket_sums, "product_sums": product_sums}


class IncrementalFeatureStore:
    """Maintains features for all cardholders from ``purchases`` and every batch applied since.

    ``purchases`` is reduced once to partial aggregates per transaction and per client, store and product. Each
    batch appends its own aggregates. A late-arriving line can change a client's largest transaction, so clients
    with new lines are recomputed from their stored aggregates, and only their rows are upserted. Only
    transactions that appear in the feed can have multiple aggregate rows, so the rest need no merging.

    Writing a batch's valid lines is the commit point. If a run is interrupted after that, the next run
    completes the batch before doing anything else.
    """

    def __init__(
        self,
        cardholders: DataFrame,
        purchases: DataFrame,
        folder: str,
        names: Sequence[str] = SELECTED_FEATURES,
        cutoff: datetime = RECENT_CUTOFF,
    ):
        self._spark = spark = cardholders.sparkSession
        record_or_validate_settings(spark, folder, names=tuple(names), cutoff=cutoff)
        self._cardholders = cardholders
        self._names = names
        self._cutoff = cutoff
        self.quarantine = KeyedTable(
            spark, f"{folder}/quarantine", REJECTED_LINES_SCHEMA, ["line_id"]
        )
        self._delivered = AppendOnlyTable(
            spark, f"{folder}/delivered_purchases", DELIVERED_PURCHASES_SCHEMA
        )

        history = prepare_client_lines(purchases, cutoff)
        self._sums = {
            grain: AppendOnlyTable(spark, f"{folder}/{grain}", agg_fn(history).schema)
            for grain, agg_fn in _GRAIN_AGGREGATORS.items()
        }
        self._add_sums(history, batch=0)
        initial_features = self._summarise(
            cardholders, *[table.read([0]) for table in self._sums.values()]
        )
        self._features = KeyedTable(
            spark, f"{folder}/clients", initial_features.schema, ["client_id"]
        )
        self._write(initial_features, batch=0)
        self._catch_up()

    def apply(self, feed: DataFrame) -> None:
        """Apply purchase feed lines as one batch, deduplicating by ``line_id`` within and across batches."""
        self._catch_up()
        self._take_in(feed, self.next_batch())
        self._catch_up()

    def read(self) -> DataFrame:
        """Return the current features, one row per cardholder."""
        return self._features.read()

    def next_batch(self) -> int:
        """Return the next batch id, equal to the number of batches applied. Batch 0 is the initial full load."""
        return self._features.next_batch()

    def changed_in(self, batch: int) -> DataFrame:
        """Return the rows upserted by an applied batch."""
        return self._features.changed_in(batch)

    def _take_in(self, feed: DataFrame, batch: int) -> None:
        min_line_id, max_line_id = feed.agg(F.min("line_id"), F.max("line_id")).first()
        applied = self._delivered.read().filter(
            col("line_id").between(min_line_id, max_line_id)
        )
        with check_purchases(
            feed.join(applied, "line_id", "left_anti").dropDuplicates(["line_id"])
        ).cached() as lines:
            self.quarantine.upsert(lines.rejected())
            if not lines.good().isEmpty():
                self._delivered.append(lines.good(), batch)

    def _catch_up(self) -> None:
        batch = self.next_batch()
        changes = self._card_changes(batch)
        if batch in self._delivered.batches():
            lines = self._delivered.read([batch])
            self._add_sums(prepare_client_lines(lines, self._cutoff), batch)
            changes.append(lines)
        if changes:
            affected_ids = reduce(
                DataFrame.union, [df.select("client_id") for df in changes]
            )
            cardholders = self._current_cards(affected_ids).join(
                affected_ids.distinct(), "client_id", "left_semi"
            )
            sums = [
                bloom_semi_join(table.read(), affected_ids, "client_id")
                for table in self._sums.values()
            ]
            self._write(
                self._summarise(cardholders, *sums, extended=self._delivered.read()),
                batch,
            )

    def _write(self, features: DataFrame, batch: int) -> None:
        with default_settings(self._spark, NARROW_ROW_CONF):
            self._features.upsert(features, batch)

    def _card_changes(self, batch: int) -> list[DataFrame]:
        return []

    def _current_cards(self, affected_ids: DataFrame) -> DataFrame:
        return self._cardholders

    def _add_sums(self, lines: DataFrame, batch: int) -> None:
        """Append partial aggregates, colocated by client so later rollups can combine them before the shuffle."""
        if all(batch in table.batches() for table in self._sums.values()):
            return
        layout = ClientLayout.measure(lines)
        subsets = [
            layout.gathered(lines),
            *([layout.scattered(lines)] if layout.large else []),
        ]
        sums = {
            grain: reduce(DataFrame.unionByName, map(agg_fn, subsets))
            for grain, agg_fn in _GRAIN_AGGREGATORS.items()
        }
        run_concurrently(
            self._spark,
            {
                grain: partial(table.append, sums[grain], batch)
                for grain, table in self._sums.items()
            },
        )

    def _summarise(
        self,
        cardholders: DataFrame,
        baskets: DataFrame,
        products: DataFrame,
        extended: DataFrame | None = None,
    ) -> DataFrame:
        return join_feature_blocks(
            cardholders,
            build_blocks_from_sums(baskets, products, set(self._names), extended),
            self._names,
        )


class CardholderFeatureStore(IncrementalFeatureStore):
    """Incremental feature store that also updates the cardholder ``register`` from a feed.

    Aggregates are kept for all buyers, registered or not, so a new cardholder's earlier purchases are included.
    Both feeds are written under the same batch id. If a run is interrupted between the two writes, the next run
    completes the batch with the committed feed and ingests the other when it is redelivered.
    """

    def __init__(
        self,
        cardholders: DataFrame,
        purchases: DataFrame,
        folder: str,
        names: Sequence[str] = SELECTED_FEATURES,
        cutoff: datetime = RECENT_CUTOFF,
    ):
        self.register = CardholderRegister(cardholders, f"{folder}/register")
        super().__init__(
            cardholders, purchases, f"{folder}/feature_table", names, cutoff
        )

    def apply_both(self, cardholder_feed: DataFrame, purchase_feed: DataFrame) -> None:
        """Apply both feeds as one batch, so a client present in both is recomputed only once."""
        self._catch_up()
        batch = self.next_batch()
        feeds = {self.register.merge: cardholder_feed, self._take_in: purchase_feed}
        run_concurrently(
            self._spark,
            {ingest: partial(ingest, feed, batch) for ingest, feed in feeds.items()},
        )
        self._catch_up()

    def _card_changes(self, batch: int) -> list[DataFrame]:
        return (
            [self.register.changed_in(batch)]
            if batch < self.register.next_batch()
            else []
        )

    def _current_cards(self, affected_ids: DataFrame) -> DataFrame:
        return self.register.read(touched_by=affected_ids)
