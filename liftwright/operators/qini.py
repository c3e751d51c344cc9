"""The Qini curve (Radcliffe, 2007): incremental buyers from targeting all clients at or above each score.

Uplift at k evaluates a score at a single contact rate. The area between this curve and the random-targeting
baseline evaluates the whole ranking.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc_nulls_last,
    lit,
    max_by,
    try_divide,
    zeroifnull,
)

from liftwright.functions.numeric import nan_to_null, snap_to_zero
from liftwright.operators.arms import ARM_FLAGS, in_arm, with_arm
from liftwright.operators.ranking import with_running_totals
from liftwright.sources.storage import materialize


def compute_qini_points(scored_df: DataFrame, score_column: str) -> DataFrame:
    """Compute one Qini point per distinct score among clients in either arm, so ties are never split.

    Each point covers the clients at or above its score. It holds client and buyer counts per arm, their ``share`` of
    all clients, and ``qini``: treated buyers minus control buyers scaled to the treated count. ``qini_area`` is the
    same in every row. Missing scores are grouped into a final point. The result is empty if there are no clients.

    Clients are aggregated by score before sorting, so even a heavily skewed score contributes only one row.
    """
    counts = {f"n_{arm}": count_if(in_arm(arm)) for arm in ARM_FLAGS}
    counts |= {
        f"{arm}_buyers": count_if(in_arm(arm) & (col("target") == 1))
        for arm in ARM_FLAGS
    }
    # Adding zero normalises -0.0 to 0.0.
    score = (nan_to_null(col(score_column).cast("double")) + 0.0).alias("score")
    score_counts = (
        with_arm(scored_df)
        .groupBy(score)
        .agg(*[count.alias(name) for name, count in counts.items()])
    )
    points = materialize(
        with_running_totals(score_counts, [desc_nulls_last("score")], list(counts))
    )

    totals = {name: col(f"running_{name}") for name in counts}
    n_targeted = totals["n_treated"] + totals["n_control"]
    n_tied = col("n_treated") + col("n_control")
    # Derive the previous point by subtracting this point's counts, which avoids an unpartitioned window.
    qini = _incremental_buyers(**totals)
    prev_qini = _incremental_buyers(
        **{name: totals[name] - col(name) for name in counts}
    )
    area_under_curve = F.sum(n_tied * (prev_qini + qini) / 2) / F.sum(n_tied)
    n_clients, qini_area = points.agg(
        F.sum(n_tied), snap_to_zero(area_under_curve - max_by(qini, n_targeted) / 2)
    ).first()
    return points.select(
        "score",
        *[total.alias(name) for name, total in totals.items()],
        (n_targeted / lit(n_clients)).alias("share"),
        qini.alias("qini"),
        lit(qini_area).cast("double").alias("qini_area"),
    )


def _incremental_buyers(
    n_treated: Column, n_control: Column, treated_buyers: Column, control_buyers: Column
) -> Column:
    baseline_buyers = try_divide(control_buyers.cast("double") * n_treated, n_control)
    return snap_to_zero(treated_buyers - zeroifnull(baseline_buyers))
