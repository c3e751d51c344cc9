"""Near-duplicate detection with SuperMinHash signatures (Ertl, 2017).

1. Collapse documents with identical shingle sets into one node, so exact duplicates add no further cost.
2. Assign nodes whose signatures match on an entire band to the same LSH bucket.
3. Verify each node against one pivot per bucket. This takes linear time and resolves tight duplicate clusters.
4. In buckets that are still oversized, such as those of templated pages, prune nodes that provably have no match.
   Verify the rest against a second pivot, the node with the fewest exclusive shingles. Both steps are linear.
5. Split buckets that still span multiple components into tiles (block pairs) of bounded size and verify every
   remaining pair. No match is lost, and each tile returns a spanning forest instead of all matching pairs.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    lit,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from liftwright.llm.arrays import (
    sizes_to_bounds,
    mix64,
    bounds_to_segment_ids,
    apply_text_udf,
    segment_sums,
)
from liftwright.llm.checkpoints import checkpoint
from liftwright.llm.components import connected_components, union_find
from liftwright.llm.joins import (
    join_on_row_key,
    select_keyed_texts,
    skew_aware_join,
    row_key,
    unique_column_name,
    with_group_aggregates,
)
from liftwright.llm.words import build_shingle_sets
from liftwright.operators.filters import bloom_semi_join

# A node's weight is its shingle count plus this overhead, which bounds both shingles and nodes per tile.
_NODE_WEIGHT = 256
_MATRIX_COLUMNS = 4096
_MEMBER = ("bucket", "node", "n_shingles")


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH candidate search settings.

    Two documents match if the Jaccard similarity of their sets of ``shingle_words``-word shingles is at least
    ``percent`` per cent. With 32 bands of 4 slots, the probability that a pair shares no bucket is below 1e-7
    at 80% similarity and below 1e-10 at 85%. ``block_weight`` is about half the number of shingles per tile,
    and a bucket is oversized if its unresolved nodes fill more than ``crowd_blocks`` blocks of that weight.
    These two settings affect only performance.
    """

    percent: int = 80
    shingle_words: int = 5
    bands: int = 32
    band_slots: int = 4
    block_weight: int = 250_000
    crowd_blocks: int = 8

    def links(self, intersection_size, left_size, right_size):
        """Return whether the Jaccard similarity meets the threshold. Accepts scalars, arrays or columns."""
        return 100 * intersection_size >= self.percent * (
            left_size + right_size - intersection_size
        )


def group_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the smallest ``doc_id`` in the connected component) and ``kept``.

    ``kept`` is true when ``doc_id`` equals ``component_id``. Texts with no words never match.
    A row with a null ``doc_id`` is matched normally, but is kept only if every id in its component is null.
    Rows with the same id but different text are separate documents. Shingles are compared by 64-bit hashes.
    """
    groups = _find_duplicate_groups(docs, config).select(
        "row_key", "n_shingles", col("first_row.id").alias("component_id")
    )
    component_id = coalesce("component_id", col("doc_id").cast("long"))
    return join_on_row_key(docs, groups).withColumns(
        {
            "n_shingles": zeroifnull("n_shingles"),
            "component_id": component_id,
            "kept": component_id.eqNullSafe(col("doc_id")),
        }
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per ``group_near_duplicates`` group, preserving the input columns.

    The row with the smallest ``doc_id`` is kept, with ties broken by text hash and row hash. Texts with no
    words are not grouped and are deduplicated only by id and text.
    """
    key_col = unique_column_name(docs, "row_key")
    tiebreak_col = unique_column_name(docs, "row_hash")
    duplicate_keys = (
        _find_duplicate_groups(docs, config)
        .filter(col("row_key") != col("first_row"))
        .select(col("row_key").alias(key_col))
    )
    keyed = docs.select(
        "*",
        row_key().alias(key_col),
        xxhash64(struct("*").cast("string")).alias(tiebreak_col),
    )
    deduplicated = keyed.withColumn(
        tiebreak_col,
        row_number().over(Window.partitionBy(key_col).orderBy(tiebreak_col)),
    ).filter(col(tiebreak_col) == 1)
    return deduplicated.join(
        checkpoint(duplicate_keys).hint("merge"), key_col, "left_anti"
    ).drop(key_col, tiebreak_col)


def super_minhash(hashes: np.ndarray, bounds: np.ndarray, num_slots: int) -> np.ndarray:
    """Compute the SuperMinHash signature of each set of hashes, as one row of ``num_slots`` values.

    Each element generates its own permutation of the slots and assigns ``rank + uniform`` to the slot at each
    rank; each slot keeps its minimum. Because an element ranks only one slot first, slots are negatively
    correlated, which lowers the variance. Values increase with rank, so a set exits early once its slots are filled.
    """
    signatures = np.full((len(bounds) - 1, num_slots), np.inf)
    set_ids = bounds_to_segment_ids(bounds)
    active_indices = np.arange(len(hashes))
    unfilled_sets = np.flatnonzero(np.diff(bounds))
    permutations = np.tile(
        np.arange(num_slots, dtype=np.min_scalar_type(num_slots - 1)), len(hashes)
    )
    for rank in range(num_slots):
        if not len(active_indices):
            break
        hashes = mix64(hashes)
        swap_indices = (
            active_indices * num_slots
            + rank
            + (((hashes & 0xFFFFFFFF) * (num_slots - rank)) >> 32).astype(np.int64)
        )
        slots = permutations[swap_indices]
        permutations[swap_indices] = permutations[active_indices * num_slots + rank]
        np.minimum.at(
            signatures.reshape(-1),
            set_ids * num_slots + slots,
            rank + (hashes >> 32) / 2**32,
        )
        unfilled_sets = unfilled_sets[np.isinf(signatures[unfilled_sets]).any(axis=1)]
        is_active = np.isin(set_ids, unfilled_sets, kind="table")
        hashes = hashes[is_active]
        set_ids = set_ids[is_active]
        active_indices = active_indices[is_active]
    return signatures


def _find_duplicate_groups(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return ``n_shingles`` and the component's canonical row key (``first_row``) for each ``row_key`` with words."""
    texts = select_keyed_texts(docs)
    signatures = checkpoint(
        texts.withColumn("signed", _lsh_signature(config)).select("row_key", "signed.*")
    )
    non_empty = signatures.filter(col("n_shingles") > 0)
    first_row = F.min(struct(col("row_key.id").isNull(), "row_key"))["row_key"]
    node_aggs = [first(name).alias(name) for name in ("n_shingles", "buckets")]
    nodes = checkpoint(
        non_empty.groupBy("node").agg(
            first_row.alias("row_key"), count("*").alias("copies"), *node_aggs
        )
    )

    clustered = nodes.join(
        _cluster_candidates(texts, nodes, config), "node", "left"
    ).select("node", "row_key", _component_or_node())
    canonical_keys = with_group_aggregates(
        clustered, "component", "node", first_row.alias("first_row")
    ).select("node", "first_row")
    return skew_aware_join(
        non_empty.drop("buckets").distinct(),
        checkpoint(canonical_keys),
        "node",
        spread="row_key",
    )


def _lsh_signature(config: SimilarityConfig) -> Column:
    """Compute the 128-bit digest and size of each text's shingle set, and one LSH bucket per signature band."""

    def compute_signatures(texts: pa.Array) -> pa.Array:
        shingles, bounds = build_shingle_sets(texts, config.shingle_words)
        digests = np.column_stack(
            [segment_sums(shingles, bounds), segment_sums(mix64(shingles), bounds)]
        )
        signatures = super_minhash(
            shingles, bounds, config.bands * config.band_slots
        ).view(np.uint64)
        buckets = mix64(np.arange(config.bands, dtype=np.uint64))
        for one_slot_per_band in np.hsplit(signatures, config.band_slots):
            buckets = mix64(buckets ^ one_slot_per_band)
        columns = (
            [digest.tobytes() for digest in digests],
            np.diff(bounds),
            list(buckets.view(np.int64)),
        )
        return pa.StructArray.from_arrays(
            [pa.array(column) for column in columns], ["node", "n_shingles", "buckets"]
        )

    return apply_text_udf(
        compute_signatures,
        "struct<node: binary, n_shingles: long, buckets: array<long>>",
    )


def _cluster_candidates(
    texts: DataFrame, nodes: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Compute connected components over the verified matches between nodes that share a bucket."""
    entries = nodes.select(
        explode("buckets").alias("bucket"), "node", "copies", "n_shingles"
    )
    most_frequent_node = F.max(struct("copies", "node"))["node"].alias("pivot")
    members = with_group_aggregates(
        entries,
        "bucket",
        "node",
        most_frequent_node,
        count("*").alias("size"),
        having=col("size") > 1,
    )
    members = checkpoint(members.select(*_MEMBER, "pivot"))
    shingle_sets = _build_candidate_shingle_sets(
        texts, nodes.join(members.select("node").distinct(), "node"), config
    )

    components = connected_components(
        _verify_pivot_links(members, shingle_sets, config)
    )
    unresolved_members, unresolved_buckets = _find_unresolved_buckets(
        members, components, config
    )
    is_oversized = col("stray_blocks") > config.crowd_blocks
    if not unresolved_buckets.filter(is_oversized).isEmpty():
        candidates = _prune_candidates(
            unresolved_members.filter(is_oversized), shingle_sets, config
        )
        components = connected_components(
            components.union(_verify_pivot_links(candidates, shingle_sets, config))
        )
        remaining = (
            unresolved_members.filter(~is_oversized)
            .select(*_MEMBER)
            .union(candidates.select(*_MEMBER))
        )
        unresolved_members, _ = _find_unresolved_buckets(remaining, components, config)
    tiles = _tiles(unresolved_members).join(shingle_sets.hint("merge"), "node")

    def verify_tile(tile: pa.Table) -> pa.Table:
        return _build_tile_spanning_forest(tile, config)

    tile_edges = checkpoint(
        tiles.groupBy("bucket", "tile").applyInArrow(
            verify_tile, "node binary, component binary"
        )
    )
    return (
        components
        if tile_edges.isEmpty()
        else connected_components(components.union(tile_edges))
    )


def _build_candidate_shingle_sets(
    texts: DataFrame, candidates: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Recompute shingle sets for the candidates, which is cheaper than storing them for every document."""

    def compute_shingles(texts: pa.Array) -> pa.Array:
        shingles, bounds = build_shingle_sets(texts, config.shingle_words)
        return pa.ListArray.from_arrays(
            bounds.astype(np.int32), shingles.view(np.int64)
        )

    candidate_keys = checkpoint(candidates.select("row_key", "node"))
    prefiltered = bloom_semi_join(texts, candidate_keys, "row_key").dropDuplicates(
        ["row_key"]
    )
    return checkpoint(
        prefiltered.join(candidate_keys, "row_key").select(
            "node", apply_text_udf(compute_shingles, "array<long>").alias("shingles")
        )
    )


def _verify_pivot_links(
    members: DataFrame, shingle_sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    pairs = (
        members.filter(col("node") != col("pivot")).select("node", "pivot").distinct()
    )
    pairs = skew_aware_join(
        pairs.join(shingle_sets.hint("merge"), "node"),
        shingle_sets.toDF("pivot", "others"),
        "pivot",
        spread="node",
    )
    sizes = [
        F.size(column).cast("long")
        for column in (array_intersect("shingles", "others"), "shingles", "others")
    ]
    return pairs.filter(config.links(*sizes)).select("node", "pivot")


def _find_unresolved_buckets(
    members: DataFrame, components: DataFrame, config: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return ``(members, buckets)`` for buckets that span multiple components, deduplicated by membership.

    Both DataFrames include the number of blocks filled by a bucket's ``largest`` component (``settled_blocks``)
    and by its other nodes (``stray_blocks``).
    """
    members = checkpoint(
        members.join(components, "node", "left").select(*_MEMBER, _component_or_node())
    )
    component_stats = members.groupBy("bucket", "component").agg(
        F.sum(col("n_shingles") + _NODE_WEIGHT).alias("weight"),
        bit_xor(xxhash64("node")).alias("roster"),
    )
    buckets = component_stats.groupBy("bucket").agg(
        F.max(struct("weight", "component"))["component"].alias("largest"),
        ceil(F.max("weight") / config.block_weight).alias("settled_blocks"),
        ceil((F.sum("weight") - F.max("weight")) / config.block_weight).alias(
            "stray_blocks"
        ),
        bit_xor("roster").alias("roster"),
    )
    unresolved_blocks = col("stray_blocks")
    resolved_blocks = col("settled_blocks")
    by_membership = buckets.filter(unresolved_blocks > 0).groupBy(
        "roster", "largest", resolved_blocks, unresolved_blocks
    )
    unresolved_buckets = checkpoint(
        by_membership.agg(F.min("bucket").alias("bucket")).drop("roster")
    )
    return (
        skew_aware_join(members, unresolved_buckets, "bucket", spread="node"),
        unresolved_buckets,
    )


def _prune_candidates(
    members: DataFrame, shingle_sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Keep the members that could match another component in their bucket, and assign a new ``pivot``.

    Shingles exclusive to a node's component lower its similarity to every other component. The upper bound
    assumes a match that has all of the node's other shingles and the fewest exclusive shingles of any member.
    The member with that minimum becomes the pivot.
    """
    members = checkpoint(members.select(*_MEMBER, "component"))
    nodes = members.select("node", xxhash64("component").alias("holder")).distinct()
    node_shingles = nodes.join(shingle_sets.hint("merge"), "node").select(
        "node", "holder", explode("shingles").alias("shingle")
    )
    shingles = node_shingles.groupBy("shingle").agg(
        (F.min("holder") < F.max("holder")).alias("is_common")
    )
    common_shingles = skew_aware_join(
        node_shingles,
        checkpoint(shingles.filter("is_common").select("shingle")),
        "shingle",
        spread="node",
    )
    member_stats = checkpoint(
        members.join(
            common_shingles.groupBy("node").agg(count("*").alias("n_common")), "node"
        )
    )

    size = col("n_shingles")
    n_common = col("n_common")
    pivot = F.min(struct((size - n_common).alias("n_own"), "node")).alias("plainest")
    may_match = config.links(n_common, size, n_common + col("plainest.n_own"))
    candidates = with_group_aggregates(member_stats, "bucket", "node", pivot).filter(
        may_match
    )
    return checkpoint(candidates.select(*_MEMBER, col("plainest.node").alias("pivot")))


def _tiles(members: DataFrame) -> DataFrame:
    """Assign members of unresolved buckets to tiles so that every cross-component pair in a bucket shares a tile.

    A tile pairs a block of unresolved nodes with a later block, so the largest component is never compared with itself.
    """
    unresolved_blocks = col("stray_blocks")
    resolved_blocks = col("settled_blocks")
    is_unresolved = col("component") != col("largest")
    member_hash = xxhash64("node", "bucket")
    block = when(is_unresolved, pmod(member_hash, unresolved_blocks)).otherwise(
        unresolved_blocks + pmod(member_hash, resolved_blocks)
    )
    paired_blocks = sequence(
        lit(0),
        when(is_unresolved, unresolved_blocks + resolved_blocks).otherwise(
            unresolved_blocks
        )
        - 1,
    )
    return (
        members.select(
            "bucket",
            "node",
            "component",
            block.alias("block"),
            explode(paired_blocks).alias("partner"),
        )
        .filter(col("block") != col("partner"))
        .select(
            "bucket",
            "node",
            "component",
            sort_array(array("block", "partner")).alias("tile"),
        )
    )


def _build_tile_spanning_forest(tile: pa.Table, config: SimilarityConfig) -> pa.Table:
    """Build a spanning forest of the matches between a tile's components, verified on full shingle sets."""
    shingle_sets = tile["shingles"].combine_chunks()
    components = tile["component"].combine_chunks().dictionary_encode()
    sizes = pc.list_value_length(shingle_sets).to_numpy().astype(np.int64)
    shingle_ids = shingle_sets.flatten().dictionary_encode().indices.to_numpy()
    set_ids = bounds_to_segment_ids(sizes_to_bounds(sizes))

    # Prune sets that have too many shingles found nowhere else in the tile to reach the threshold.
    is_shared = np.bincount(shingle_ids)[shingle_ids] > 1
    max_overlap = np.bincount(set_ids[is_shared], minlength=len(sizes))
    is_candidate = config.links(max_overlap, sizes, max_overlap)
    entry_mask = is_shared & is_candidate[set_ids]
    intersection_sizes = _pairwise_intersection_sizes(
        np.cumsum(is_candidate)[set_ids[entry_mask]] - 1,
        shingle_ids[entry_mask],
        int(is_candidate.sum()),
    )

    left, right = np.nonzero(
        config.links(
            intersection_sizes, sizes[is_candidate][:, None], sizes[is_candidate]
        )
    )
    component_indices = components.indices.to_numpy()[is_candidate]
    labels = components.dictionary
    roots = union_find(len(labels), component_indices[left], component_indices[right])
    non_roots = np.flatnonzero(roots != np.arange(len(labels)))
    return pa.table(
        {"node": labels.take(non_roots), "component": labels.take(roots[non_roots])}
    )


def _pairwise_intersection_sizes(
    rows: np.ndarray, elements: np.ndarray, size: int
) -> np.ndarray:
    """Compute pairwise intersection sizes for ``size`` sets from the nonzero entries of their incidence matrix."""
    distinct, columns = np.unique(elements, return_inverse=True)
    intersection_sizes = np.zeros((size, size), np.int64)
    for start in range(0, len(distinct), _MATRIX_COLUMNS):
        in_chunk = (columns >= start) & (columns < start + _MATRIX_COLUMNS)
        matrix = np.zeros(
            (size, min(_MATRIX_COLUMNS, len(distinct) - start)), np.float32
        )
        matrix[rows[in_chunk], columns[in_chunk] - start] = 1
        intersection_sizes += (matrix @ matrix.T).astype(np.int64)
    return intersection_sizes


def _component_or_node() -> Column:
    return coalesce("component", "node").alias("component")
