"""DuckDB reference queries for input profiling and data quality checks."""

from pyspark.sql.types import NumericType

from liftwright.operators.integrity import RECEIPT_COLUMNS
from liftwright.plans.features_sql import FEATURE_TABLE
from liftwright.plans.purchases_sql import FINITE_LINES, NAN_FREE_LINES
from liftwright.sources.schemas import INPUT_SCHEMAS, PURCHASES_SCHEMA, columns_of_type


def _first_lines_sql(sort_columns: list[str], limit: int) -> str:
    order_by = ", ".join(
        f"{name} NULLS LAST"
        for name in dict.fromkeys(sort_columns + PURCHASES_SCHEMA.names)
    )
    ranked_sql = f"SELECT row_number() OVER (ORDER BY {order_by}) AS position, * FROM {NAN_FREE_LINES}"
    return f"{ranked_sql} QUALIFY position <= {limit}"


def _key_check_sql(
    check_name: str,
    table: str,
    key: str,
    operator: str,
    ref_table: str,
    blocks: bool = False,
) -> str:
    is_violation = (
        f"id {operator} (SELECT {key} FROM {ref_table} WHERE {key} IS NOT NULL)"
    )
    return f"""
    SELECT '{check_name}' AS check_name, count(*) AS n_checked, count(*) FILTER (found) AS n_found,
           min(id) FILTER (found) AS first_id, {blocks} AND n_found > 0 AS blocking
    FROM (SELECT id, {is_violation} AS found FROM (SELECT DISTINCT {key} AS id FROM {table} WHERE {key} IS NOT NULL))
    """


def _compare_groups_sql(groups: dict[str, str]) -> str:
    a, b = groups
    stats_subqueries = [
        f"""(SELECT feature, count(*) AS n_{group}, avg(v) AS mean_{group}, min(v) AS least_{group},
                    stddev_samp(v) * (min(v) < max(v))::INT AS std_{group}
             FROM long WHERE client_id IN (SELECT client_id FROM {source}) GROUP BY feature)"""
        for group, source in groups.items()
    ]
    return f"""
    WITH long AS (
        UNPIVOT (SELECT client_id, coalesce(COLUMNS(* EXCLUDE (client_id)), 0)::DOUBLE FROM ({FEATURE_TABLE}))
        ON COLUMNS(* EXCLUDE (client_id)) INTO NAME feature VALUE v
    )
    SELECT feature, n_{a}, n_{b}, mean_{a}, mean_{b}, std_{a}, std_{b},
           (mean_{a} - mean_{b}) / nullif(sqrt((std_{a} ** 2 + std_{b} ** 2) / 2), 0) AS standardised_difference,
           (mean_{a} - mean_{b}) / nullif(sqrt(std_{a} ** 2 / n_{a} + std_{b} ** 2 / n_{b}), 0) AS z_score,
           coalesce(std_{a} + std_{b} = 0 AND least_{a} <> least_{b}, false) AS constants_differ
    FROM {" JOIN ".join(stats_subqueries)} USING (feature)
    """


ARM_BALANCE = _compare_groups_sql(
    {
        "treated": "uplift_train WHERE treatment_flg = 1",
        "control": "uplift_train WHERE treatment_flg = 0",
    }
)

AUDIENCE_SHIFT = _compare_groups_sql(
    {"audience": "uplift_test", "labelled": "uplift_train"}
)

TABLE_PREVIEW = f"""
SELECT * REPLACE (position::INT AS position), (SELECT count(*) FROM purchases) AS n_rows, 13 AS n_columns
FROM ({_first_lines_sql(["transaction_datetime"], 5)})
"""

EXPLORATION_SLICE = _first_lines_sql(
    ["client_id", "transaction_id", "transaction_datetime"], 200_000
)

INPUT_KEY_CHECK = " UNION ALL ".join(
    [
        _key_check_sql(
            "train_unknown",
            "uplift_train",
            "client_id",
            "NOT IN",
            "cardholders",
            blocks=True,
        ),
        _key_check_sql(
            "test_unknown",
            "uplift_test",
            "client_id",
            "NOT IN",
            "cardholders",
            blocks=True,
        ),
        _key_check_sql(
            "train_in_test", "uplift_train", "client_id", "IN", "uplift_test"
        ),
        _key_check_sql(
            "purchase_client_unknown", "purchases", "client_id", "NOT IN", "cardholders"
        ),
        _key_check_sql(
            "purchase_product_unknown", "purchases", "product_id", "NOT IN", "products"
        ),
        _key_check_sql(
            "client_without_purchases",
            "cardholders",
            "client_id",
            "NOT IN",
            "purchases",
        ),
    ]
)

TRANSACTION_CONFLICTS = " UNION ALL ".join(f"""
    SELECT transaction_id, '{name}' AS column_name, count(DISTINCT {name}) AS n_values, count(*) AS n_lines,
           count(DISTINCT client_id) AS n_clients
    FROM {FINITE_LINES}
    WHERE transaction_id IS NOT NULL
    GROUP BY transaction_id
    HAVING n_values > 1
    """ for name in RECEIPT_COLUMNS)

COLUMN_RANGES = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{name}' AS column_name,
           min({name})::DOUBLE AS min_value, max({name})::DOUBLE AS max_value
    FROM {table}
    WHERE NOT isnan({name})
    """
    for table, schema in INPUT_SCHEMAS.items()
    for name in columns_of_type(schema, NumericType)
)
