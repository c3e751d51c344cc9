"""Personal data (PII) detection using weak supervision (Dawid and Skene, 1979; Ratner et al., 2016).

High-recall patterns generate candidate spans. The regex, gazetteer and context labelers each vote for or against
a span, or abstain. Expectation-maximisation estimates each labeler's accuracy from their agreement, and the
resulting soft labels train a logistic regression span classifier. No labelled data is needed.

All text and span processing uses built-in SQL functions. Features are discrete, so both models are fitted
on counts of distinct feature combinations, a table of at most a few thousand rows for any corpus.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    create_map,
    element_at,
    exp,
    floor,
    least,
    length,
    lit,
    log2,
    posexplode,
    regexp_extract_all,
    right,
    sort_array,
    split,
    struct,
    when,
    zeroifnull,
    zip_with,
)

from liftwright.llm.checkpoints import checkpoint
from liftwright.llm.joins import join_on_row_key, select_keyed_texts
from liftwright.llm.personal_data_kinds import (
    NON_PERSONAL_CUES,
    NON_PERSONAL_WORDS,
    PERSONAL_DATA_KINDS,
    LINKING_WORDS,
    PersonalDataKind,
    regex_alternation,
)

LABELERS = ("regex", "gazetteer", "context")

_CONTEXT_CHARACTERS = 40
# Prior on labeler accuracy, as pseudo-counts: 17 correct votes out of 20.
_PRIOR_RIGHT, _PRIOR_VOTES = 17, 20
_EM_STEPS, _NEWTON_STEPS, _RIDGE = 200, 40, 0.01


class SpanModel(NamedTuple):
    """Estimated labeler accuracies (excluding abstentions) and the classifier's feature weights."""

    reliabilities: dict[str, float]
    weights: dict[str, float]


def find_personal_data(
    docs: DataFrame,
    kinds: Sequence[PersonalDataKind] = PERSONAL_DATA_KINDS,
    threshold: float = 0.5,
) -> DataFrame:
    """Add a ``spans`` column of detected personal data, sorted in ``kinds`` order and then by position.

    Each span has a ``kind``, ``start`` and ``end`` offsets in code points (zero-based, end exclusive), a ``base``
    flag and the classifier's ``probability``. Well-formed base spans are always included. Spans of other kinds
    are included if their probability is at least ``threshold`` and they overlap no base span. The models are
    trained on ``docs``, counting duplicate rows once.
    """
    candidates = checkpoint(vote_on_candidates(docs, kinds))
    probability = _span_probability(fit_span_model(candidates))
    is_base_kind = col("kind").isin([kind.name for kind in kinds if kind.base])
    spans = candidates.withColumns(
        {"base": is_base_kind, "probability": probability}
    ).filter(
        when(col("base"), col("regex") > 0).otherwise(col("probability") >= threshold)
    )

    is_base = col("base")
    start = col("start")
    end = col("end")
    preceding_window, following_window = (
        Window.partitionBy("row_key").orderBy(order)
        for order in (start.asc(), start.desc())
    )
    overlaps_base = (F.max(when(is_base, end)).over(preceding_window) > start) | (
        F.min(when(is_base, start)).over(following_window) < end
    )
    spans = spans.withColumn("stays", is_base | ~overlaps_base.eqNullSafe(True)).filter(
        "stays"
    )
    span = struct(
        "place", struct("kind", "start", "end", "base", "probability").alias("span")
    )
    annotated = join_on_row_key(
        docs,
        spans.groupBy("row_key").agg(
            sort_array(collect_list(span))["span"].alias("spans")
        ),
    )
    return annotated.withColumn(
        "spans", coalesce("spans", array().cast(annotated.schema["spans"].dataType))
    )


def vote_on_candidates(
    docs: DataFrame, kinds: Sequence[PersonalDataKind] = PERSONAL_DATA_KINDS
) -> DataFrame:
    """Return one row per candidate span, with each labeler's vote (1, -1 or 0) and the classifier's ``features``."""
    matches = posexplode(
        concat(*[_find_matches(col("text"), kind) for kind in kinds])
    ).alias("place", "match")
    candidates = (
        select_keyed_texts(docs)
        .select("row_key", matches)
        .select("row_key", "place", "match.*")
        .distinct()
    )
    value = col("value")
    left_context = col("before")
    end = F.sum(col("gap") + length(value)).over(
        Window.partitionBy("row_key", "kind").orderBy("place")
    )

    def select_by_kind(exprs: Sequence[Column]) -> Column:
        return coalesce(
            *[when(col("kind") == kind.name, expr) for kind, expr in zip(kinds, exprs)]
        )

    well_formed = select_by_kind([kind.well_formed(value) for kind in kinds])
    in_gazetteer = select_by_kind(
        [value.rlike(kind.known) if kind.known else lit(False) for kind in kinds]
    )
    has_cue = select_by_kind(
        [_has_preceding_cue(left_context, kind.cues) for kind in kinds]
    )
    votes = {
        "regex": zeroifnull(2 * well_formed.cast("int") - 1),
        "gazetteer": _vote(
            in_gazetteer,
            value.rlike(rf"(?i)(?:^| ){regex_alternation(NON_PERSONAL_WORDS)}(?: |$)"),
        ),
        "context": _vote(has_cue, _has_preceding_cue(left_context, NON_PERSONAL_CUES)),
    }
    feature_exprs = {
        **{labeler: col(labeler) for labeler in LABELERS},
        "length": least(floor(log2(length(value))), lit(6)),
        "assigned": left_context.rlike(r"""[=:][ "']*\z"""),
        "starts_sentence": left_context.rlike(r"(?:^|[.!?\n])\s*\z"),
    }
    features = array(
        *[
            concat_ws(" ", "kind", lit(name), expr)
            for name, expr in feature_exprs.items()
        ]
    )
    labeled = candidates.withColumns(
        {**votes, "start": end - length(value), "end": end}
    )
    return labeled.select(
        "row_key",
        "place",
        "kind",
        "start",
        "end",
        *LABELERS,
        features.alias("features"),
    )


def fit_span_model(candidates: DataFrame) -> SpanModel:
    """Fit the label model and then the classifier. Spans on which all labelers abstain are negative examples."""
    combinations = sorted(candidates.groupBy("features", *LABELERS).count().collect())
    votes = np.array(
        [[row[labeler] for labeler in LABELERS] for row in combinations]
    ).reshape(-1, len(LABELERS))
    counts = np.array([row["count"] for row in combinations])
    reliabilities = estimate_reliabilities(votes, counts)
    soft_labels = np.where(votes.any(axis=1), _posterior(votes, reliabilities), 0.0)

    feature_names = sorted({name for row in combinations for name in row["features"]})
    design_matrix = np.array(
        [[name in row["features"] for name in feature_names] for row in combinations],
        float,
    )
    weights = _logistic_regression(
        design_matrix.reshape(len(combinations), len(feature_names)),
        soft_labels,
        counts,
    )
    return SpanModel(
        dict(zip(LABELERS, reliabilities.tolist())),
        dict(zip(feature_names, weights.tolist())),
    )


def estimate_reliabilities(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's accuracy by expectation-maximisation, given rows of votes and their counts.

    Assumes independent labeler errors and a 50% prior that a span with votes is personal data. Rows with a
    single vote then carry no information about accuracy, and are excluded because they would only slow convergence.
    """
    has_multiple_votes = np.count_nonzero(votes, axis=1) > 1
    votes = votes[has_multiple_votes]
    counts = counts[has_multiple_votes]
    reliabilities = np.full(votes.shape[1], _PRIOR_RIGHT / _PRIOR_VOTES)
    for _ in range(_EM_STEPS):
        posterior = _posterior(votes, reliabilities)[:, None]
        expected_correct = counts @ (
            (votes > 0) * posterior + (votes < 0) * (1 - posterior)
        )
        reliabilities = (expected_correct + _PRIOR_RIGHT) / (
            counts @ (votes != 0) + _PRIOR_VOTES
        )
    return reliabilities


def _posterior(votes: np.ndarray, reliabilities: np.ndarray) -> np.ndarray:
    return _sigmoid(votes @ np.log(reliabilities / (1 - reliabilities)))


def _logistic_regression(
    design_matrix: np.ndarray, targets: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Minimise the ridge-penalised cross-entropy using Newton's method with a step-halving line search."""

    def loss(weights: np.ndarray) -> float:
        logits = design_matrix @ weights
        return (
            counts @ (np.logaddexp(0, logits) - targets * logits)
            + _RIDGE / 2 * weights @ weights
        )

    weights = np.zeros(design_matrix.shape[1])
    for _ in range(_NEWTON_STEPS):
        fitted = _sigmoid(design_matrix @ weights)
        gradient = design_matrix.T @ (counts * (fitted - targets)) + _RIDGE * weights
        hessian = (
            design_matrix.T * (counts * fitted * (1 - fitted))
        ) @ design_matrix + _RIDGE * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        weights = min(
            [weights - step / 2**halvings for halvings in range(12)], key=loss
        )
    return weights


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _span_probability(model: SpanModel) -> Column:
    entries = [lit(item) for entry in model.weights.items() for item in entry]
    weights = create_map(*entries).cast("map<string, double>")
    logit = aggregate(
        "features", lit(0.0), lambda acc, feature: acc + element_at(weights, feature)
    )
    return 1 / (1 + exp(-logit))


def _find_matches(text: Column, kind: PersonalDataKind) -> Column:
    """Return the leftmost non-overlapping matches, each with the length and trailing text of the preceding gap."""

    def build_match(value: Column, gap: Column) -> Column:
        left_context = right(gap, lit(_CONTEXT_CHARACTERS)).alias("before")
        return struct(
            lit(kind.name).alias("kind"),
            value.alias("value"),
            length(gap).alias("gap"),
            left_context,
        )

    values = regexp_extract_all(text, lit(kind.pattern), 0)
    matches = F.filter(
        zip_with(values, split(text, kind.pattern), build_match),
        lambda match: match.value.isNotNull(),
    )
    return when(text.rlike(kind.pattern), matches).otherwise(array())


def _has_preceding_cue(left_context: Column, cues: str) -> Column:
    """Check whether a cue word precedes the span, allowing one linking word in between."""
    return left_context.rlike(
        rf"(?iu)(?<!\p{{L}}){regex_alternation(cues)}(?: {regex_alternation(LINKING_WORDS)})?[^\p{{L}}\n]{{0,5}}\z"
    )


def _vote(is_positive: Column, is_negative: Column) -> Column:
    return when(is_negative, -1).when(is_positive, 1).otherwise(0)
