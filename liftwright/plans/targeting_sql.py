"""DuckDB reference queries for the rule-based targeting metrics."""

from liftwright.plans.features_sql import TRAINING_MATRIX
from liftwright.plans.purchases_sql import IS_RECENT

_RECENT_ACTIVITY = f"(SELECT client_id, count(*) AS score FROM purchases WHERE {IS_RECENT} GROUP BY client_id)"

_RANKED_ARMS = f"""(
    SELECT client_id, treatment_flg, score, target,
           row_number() OVER (PARTITION BY treatment_flg ORDER BY score DESC NULLS LAST, client_id) AS rank,
           count(*) OVER (PARTITION BY treatment_flg) AS n
    FROM uplift_train LEFT JOIN {_RECENT_ACTIVITY} USING (client_id)
    WHERE treatment_flg IN (0, 1)
)"""

_ARM_SIZES = "count(*) FILTER (treatment_flg = 1) AS n_treated, count(*) FILTER (treatment_flg = 0) AS n_control"


def _uplift_metrics_sql(rate: str) -> str:
    in_top_k = f"rank <= floor(n * {rate})"
    return f"""
    count(*) FILTER (treatment_flg = 1 AND {in_top_k}) AS k_treated,
    count(*) FILTER (treatment_flg = 0 AND {in_top_k}) AS k_control,
    avg(target) FILTER (treatment_flg = 1 AND {in_top_k}) AS treated_rate,
    avg(target) FILTER (treatment_flg = 0 AND {in_top_k}) AS control_rate,
    treated_rate - control_rate AS uplift"""


ARM_RESPONSE = """
SELECT arm, count(client_id) AS n_clients, coalesce(sum(target), 0)::BIGINT AS n_responders,
       avg(target) AS response_rate
FROM (VALUES ('treated', 1), ('control', 0)) arms(arm, treatment_flg) LEFT JOIN uplift_train USING (treatment_flg)
GROUP BY arm
"""

RANK_BY_SCORE = f"""
SELECT client_id, score, row_number() OVER (ORDER BY score DESC NULLS LAST, client_id) AS rank
FROM cardholders LEFT JOIN {_RECENT_ACTIVITY} USING (client_id)
"""

TOP_FRACTION_PER_ARM = f"""
SELECT client_id, CASE treatment_flg WHEN 1 THEN 'treated' ELSE 'control' END AS arm, rank, score, target
FROM {_RANKED_ARMS}
WHERE rank <= floor(n * 0.3e0)
"""

UPLIFT_AT_K = f"SELECT {_ARM_SIZES}, {_uplift_metrics_sql('0.3e0')} FROM {_RANKED_ARMS}"

UPLIFT_BY_RATE = f"WITH ranked AS {_RANKED_ARMS} " + " UNION ALL ".join(
    f"SELECT {percent} AS rate_pct, {_ARM_SIZES}, {_uplift_metrics_sql(f'({percent} / 100e0)')} FROM ranked"
    for percent in range(5, 101, 5)
)

QINI_CURVE = """
WITH largest AS (
    SELECT client_id, max(purchase_sum) AS total FROM purchases WHERE isfinite(purchase_sum) GROUP BY client_id
), reached AS (
    SELECT DISTINCT coalesce(total, 0) + 0e0 AS score,
           count(*) FILTER (treatment_flg = 1) OVER above AS n_treated,
           count(*) FILTER (treatment_flg = 0) OVER above AS n_control,
           count(*) FILTER (treatment_flg = 1 AND target = 1) OVER above AS treated_buyers,
           count(*) FILTER (treatment_flg = 0 AND target = 1) OVER above AS control_buyers,
           count(*) OVER above / count(*) OVER () AS share
    FROM uplift_train LEFT JOIN largest USING (client_id)
    WHERE treatment_flg IN (0, 1)
    WINDOW above AS (ORDER BY coalesce(total, 0) DESC)
), points AS (
    SELECT *, treated_buyers - coalesce(control_buyers * n_treated / nullif(n_control, 0), 0) AS gain FROM reached
), strips AS (
    SELECT *, (share - lag(share, 1, 0) OVER along) * (gain + lag(gain, 1, 0) OVER along) / 2 AS strip
    FROM points WINDOW along AS (ORDER BY share)
), measured AS (
    SELECT *, sum(strip) OVER () - arg_max(gain, share) OVER () / 2 AS area FROM strips
)
SELECT * EXCLUDE (gain, strip, area), if(abs(gain) < 1e-9, 0, gain) AS qini, if(abs(area) < 1e-9, 0, area) AS qini_area
FROM measured
"""

UPLIFT_BY_FEATURE = f"""
WITH long AS (
    UNPIVOT ({TRAINING_MATRIX}) ON COLUMNS(* EXCLUDE (client_id, treatment_flg, target)) INTO NAME feature VALUE v
), directed AS (
    SELECT *, 'low' AS direction, v AS sort_key FROM long
    UNION ALL
    SELECT *, 'high' AS direction, -v AS sort_key FROM long
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY feature, direction, treatment_flg ORDER BY sort_key, client_id) AS rank,
           count(*) OVER (PARTITION BY feature, direction, treatment_flg) AS n
    FROM directed
)
SELECT feature, direction, {_uplift_metrics_sql("0.3e0")}
FROM ranked
GROUP BY feature, direction
"""
