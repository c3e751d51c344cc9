"""Resample corpus sources to target weights using capped water-filling."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    ceil,
    col,
    count,
    count_if,
    create_map,
    explode,
    floor,
    get,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_count,
    row_number,
    spark_partition_id,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from liftwright.llm.checkpoints import checkpoint
from liftwright.llm.joins import NUM_SALT_BUCKETS, skew_aware_join, unique_column_name
from liftwright.operators.ranking import with_rank

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class MixConfig:
    """Source weights and sampling limits for a data mix.

    ``weights`` maps sources to weights, and unlisted sources default to 0. If it is a sequence, the weights
    are assigned cyclically to the sources in code-point order, nulls last. The total word budget is ``budget``
    times the corpus word count, and each source is capped at ``max_epochs`` epochs.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_epochs: float = 4.0
    seed: int = 0

    def __post_init__(self) -> None:
        weights = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.budget, self.max_epochs) < 0:
            raise ValueError(
                "A mix needs weights, and neither they nor its budget or epochs may be negative."
            )


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Add ``size`` (word count), ``source_size``, ``target``, ``repeats`` and ``taken`` (words sampled) to each row.

    Every document is repeated once per full epoch of its source. For the fractional epoch, whole documents are
    sampled in a seeded order as long as that moves the total closer to the target, so a source misses its target
    by at most half a document. The result is independent of input partitioning.

    The cutoff in that order is computed from word counts alone. Each document then compares its sort key with
    its source's cutoff, so text is not shuffled unless there are too many sources to broadcast.

    A null ``source`` is treated as a separate source. A source with no words gets a target of 0 and no repeats.
    Duplicate rows count as separate documents, and the cutoff may fall between them.
    """
    source_key, sort_key, plan_col, copy_index_col = (
        unique_column_name(docs, name) for name in ("origin", "place", "plan", "copy")
    )
    sample_hash = xxhash64(lit(config.seed), "doc_id", "text")
    df = docs.withColumns(
        {
            # Wrap the source in a struct to make the join key null-safe.
            source_key: struct(col("source").cast("string").alias("source")),
            sort_key: struct(
                pmod(sample_hash, lit(NUM_SALT_BUCKETS)).alias("slice"),
                sample_hash.alias("draw"),
            ),
            "size": zeroifnull(regexp_count("text", lit(_WORD_PATTERN))).cast("long"),
        }
    )
    plans = _build_source_plans(
        df.select(source_key, sort_key, "size").toDF("origin", "place", "size"), config
    ).toDF(source_key, plan_col)
    df = skew_aware_join(df, plans, source_key, spread=sort_key).withColumn(
        copy_index_col, lit(0).cast("long")
    )
    plan = col(plan_col)

    at_cutoff = col(sort_key).eqNullSafe(plan["cut"])
    splits_duplicates = plan["copies_taken"].between(1, plan["copies"] - 1)
    if not plans.filter(splits_duplicates).isEmpty():
        needs_row_number = at_cutoff & splits_duplicates
        df = df.filter(~needs_row_number).unionByName(
            _with_row_number(df.filter(needs_row_number), source_key, copy_index_col)
        )
    in_fractional_epoch = (col(sort_key) < plan["cut"]) | (
        at_cutoff & (col(copy_index_col) < plan["copies_taken"])
    )
    repeats = plan["epochs"] + in_fractional_epoch.eqNullSafe(True).cast("long")
    return (
        df.withColumns(
            {
                "source_size": plan["source_size"],
                "target": plan["target"],
                "repeats": repeats,
            }
        )
        .withColumn("taken", col("repeats") * col("size"))
        .drop(source_key, sort_key, plan_col, copy_index_col)
    )


def apply_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return the mixed corpus, repeating each row according to ``plan_mix`` and preserving ids and input columns."""
    temp_names = {
        name: unique_column_name(docs, f"own_{name.lower()}")
        for name in docs.columns
        if name.lower() in ("size", "source_size", "target", "repeats", "taken")
    }
    copies = explode(array_repeat(lit(0), col("repeats").cast("int")))
    repeated = plan_mix(docs.withColumnsRenamed(temp_names), config).withColumn(
        "repeats", copies
    )
    mixed = repeated.drop("size", "source_size", "target", "repeats", "taken")
    return mixed.withColumnsRenamed(
        {temp_name: name for name, temp_name in temp_names.items()}
    )


def compute_source_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add a ``target`` word count to a DataFrame of ``source`` and ``source_size``.

    The budget is allocated by weight. Sources above their cap are clamped and the excess is redistributed
    until none exceeds its cap. If all weighted sources reach their caps, the remaining budget is unused.
    """
    sources = checkpoint(_with_weight(sources, config.weights))
    weight = col("weight")
    cap = col("source_size") * float(config.max_epochs)
    level, prev_capped_count = 0.0, None
    while True:
        is_capped = weight * level > cap
        capped_count, total_words, capped_words, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum("source_size"),
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if capped_count == prev_capped_count or not uncapped_weight:
            return sources.select(
                "source", "source_size", least(weight * level, cap).alias("target")
            )
        level = max(
            level, (config.budget * total_words - capped_words) / uncapped_weight
        )
        prev_capped_count = capped_count


def _build_source_plans(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Build a ``plan`` per ``origin`` with its full ``epochs`` and the cutoff (``cut``) of its fractional epoch.

    ``copies`` rows share the cutoff's sort key, and ``copies_taken`` of them are sampled. The search first finds
    the salt bucket containing the cutoff and then scans only that bucket, so no task sums an entire source.
    """
    key_totals = checkpoint(
        doc_sizes.groupBy("origin", "place", "size").agg(count("*").alias("copies"))
    )
    key_totals = key_totals.withColumns(
        {"cell": struct("origin", "place.slice"), "words": col("size") * col("copies")}
    )
    bucket_totals = checkpoint(
        key_totals.groupBy("origin", "cell").agg(F.sum("words").alias("words"))
    )
    targets = compute_source_targets(
        bucket_totals.groupBy("origin.source").agg(F.sum("words").alias("source_size")),
        config,
    )
    epochs = zeroifnull(floor(try_divide("target", "source_size")))
    targets = targets.withColumns({"origin": struct("source"), "epochs": epochs})

    remaining_budgets = targets.select(
        "origin", (col("target") - epochs * col("source_size")).alias("wanted")
    )
    cutoff_buckets = checkpoint(
        _find_budget_cutoff(
            bucket_totals.join(remaining_budgets, "origin"), "cell"
        ).select("cell", "wanted")
    )
    cutoffs = _find_budget_cutoff(
        key_totals.join(cutoff_buckets, "cell"), "place"
    ).select(
        "origin",
        col("place").alias("cut"),
        "copies",
        ceil(col("wanted") / col("size") - 0.5).alias("copies_taken"),
    )
    plan = struct("source_size", "target", "epochs", "cut", "copies", "copies_taken")
    return checkpoint(
        targets.join(cutoffs, "origin", "left").select("origin", plan.alias("plan"))
    )


def _find_budget_cutoff(df: DataFrame, order_col: str) -> DataFrame:
    """Return the row per ``origin`` where cumulative ``words`` reach ``wanted``, with the budget left before it."""
    preceding_words = _exclusive_cumsum(
        "words", Window.partitionBy("origin").orderBy(order_col)
    )
    remaining = df.withColumn("wanted", col("wanted") - preceding_words)
    return remaining.filter((col("wanted") > 0) & (col("wanted") <= col("words")))


def _with_row_number(df: DataFrame, key: str, output_col: str) -> DataFrame:
    """Number the rows of each key from 0. A task counts only the rows that came from one partition."""
    group_col = unique_column_name(df, "run")
    offset_col = unique_column_name(df, "offset")
    group_key = struct(col(key).alias("key"), spark_partition_id().alias("part"))
    df = checkpoint(
        df.withColumns(
            {group_col: group_key, output_col: monotonically_increasing_id()}
        )
    )
    preceding_count = _exclusive_cumsum(
        "count",
        Window.partitionBy(col(group_col)["key"]).orderBy(col(group_col)["part"]),
    )
    offsets = (
        df.groupBy(group_col)
        .count()
        .select(group_col, preceding_count.alias(offset_col))
    )
    local_index = (
        row_number().over(Window.partitionBy(group_col).orderBy(output_col)) - 1
    )
    return (
        df.join(offsets.hint("merge"), group_col)
        .withColumn(output_col, col(offset_col) + local_index)
        .drop(group_col, offset_col)
    )


def _with_weight(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        entries = [
            lit(item)
            for name, weight in weights.items()
            if name is not None
            for item in (name, float(weight))
        ]
        mapped_weight = try_element_at(
            create_map(*entries).cast("map<string, double>"), col("source")
        )
        weight = when(col("source").isNull(), float(weights.get(None, 0))).otherwise(
            zeroifnull(mapped_weight)
        )
        return sources.withColumn("weight", weight)
    weight_array = lit([float(weight) for weight in weights])
    ranked = with_rank(sources, [asc_nulls_last("source")])
    return ranked.withColumn(
        "weight", get(weight_array, ((col("rank") - 1) % len(weights)).cast("int"))
    )


def _exclusive_cumsum(column: str, window: Window) -> Column:
    return F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, 0)) - col(
        column
    )
