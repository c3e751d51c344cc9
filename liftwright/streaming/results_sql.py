"""DuckDB reference queries for each stream's expected result after all input is processed."""

from liftwright.plans import purchases_sql
from liftwright.plans.features_sql import (
    ACTIVITY_NAMES,
    get_family_feature_names,
    features_sql,
)
from liftwright.plans.loading_sql import CHECKED_PURCHASES

_SHOPPERS = "SELECT DISTINCT client_id FROM purchases WHERE client_id IS NOT NULL"

STREAM_TRANSACTION_ROLLUP = purchases_sql.TRANSACTION_ROLLUP

STREAM_CLIENT_ACTIVITY = features_sql(ACTIVITY_NAMES, clients=_SHOPPERS)

STREAM_BASKET_VALUE = features_sql(
    get_family_feature_names("purch_sum"),
    clients=f"{_SHOPPERS} AND transaction_id IS NOT NULL",
)

STREAM_TOP_PRODUCT = f"SELECT * RENAME (n_lines AS lovely_prod_count) FROM ({purchases_sql.TOP_PRODUCT_PER_CLIENT})"

STREAM_ARM_RESPONSE = """
SELECT CASE WHEN gender IN ('M', 'F', 'U') THEN gender ELSE 'other' END AS gender_group,
       count(*) FILTER (treatment_flg = 1) AS n_treated, count(*) FILTER (treatment_flg = 0) AS n_control,
       avg(target) FILTER (treatment_flg = 1) AS treated_rate, avg(target) FILTER (treatment_flg = 0) AS control_rate,
       treated_rate - control_rate AS uplift
FROM uplift_train LEFT JOIN cardholders USING (client_id)
WHERE treatment_flg IN (0, 1)
GROUP BY gender_group
"""

STREAM_PURCHASE_INGEST = f"""
SELECT feed.file_name, count(*) AS n_lines,
       count(checked.line_id) - count(reason) AS n_stored,
       count(reason) AS n_rejected,
       count(*) - count(checked.line_id) AS n_skipped,
       min(transaction_datetime) FILTER (reason IS NULL) AS first_time,
       max(transaction_datetime) FILTER (reason IS NULL) AS last_time
FROM purchase_feed feed LEFT JOIN {CHECKED_PURCHASES} checked ON feed.line_id = checked.line_id
GROUP BY feed.file_name
"""
