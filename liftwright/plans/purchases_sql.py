"""DuckDB reference queries for the purchase aggregations."""

from liftwright.operators.rollups import AVERAGED_MEASURES
from liftwright.sources.schemas import PURCHASE_MEASURES

IS_RECENT = "transaction_datetime >= TIMESTAMP '2019-02-18 00:00:00'"


def cleaned_lines_sql(predicate: str, source: str = "purchases") -> str:
    """Build a subquery that sets purchase measures to null where they fail the SQL function ``predicate``."""
    replace_exprs = ", ".join(
        f"CASE WHEN {predicate}({name}) THEN {name} END AS {name}"
        for name in PURCHASE_MEASURES
    )
    return f"(SELECT * REPLACE ({replace_exprs}) FROM {source})"


def _snap_to_zero_sql(value: str, alias: str) -> str:
    return f"CASE WHEN abs({value}) < 1e-9 THEN 0 ELSE {value} END AS {alias}"


FINITE_LINES = cleaned_lines_sql("isfinite")
NAN_FREE_LINES = cleaned_lines_sql("NOT isnan")

RECENT_LINES = f"SELECT * FROM {NAN_FREE_LINES} WHERE {IS_RECENT}"

TRANSACTION_ROLLUP = f"""
SELECT client_id, transaction_id, count(*) AS n_lines,
       {", ".join(_snap_to_zero_sql(f"avg({name})", name) for name in AVERAGED_MEASURES)},
       {_snap_to_zero_sql("coalesce(sum(product_quantity), 0)", "product_quantity")},
       count(DISTINCT product_id) AS n_products
FROM {FINITE_LINES}
WHERE client_id IS NOT NULL AND transaction_id IS NOT NULL
GROUP BY client_id, transaction_id
"""

STORE_PRODUCTS = """
SELECT client_id, store_id, count(DISTINCT product_id) AS n_products
FROM purchases
WHERE client_id IS NOT NULL AND store_id IS NOT NULL
GROUP BY client_id, store_id
"""

PRODUCT_FREQUENCY = f"""
SELECT client_id, product_id, count(*) AS n_lines, count(*) FILTER ({IS_RECENT}) AS recent_lines
FROM purchases
WHERE client_id IS NOT NULL AND product_id IS NOT NULL
GROUP BY client_id, product_id
"""

TOP_PRODUCT_PER_CLIENT = f"""
SELECT client_id, product_id, n_lines
FROM ({PRODUCT_FREQUENCY})
QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY n_lines DESC, product_id) = 1
"""

CLIENT_MEASURE_SUMMARY = f"""
WITH long AS (
    UNPIVOT (SELECT client_id, transaction_id, {", ".join(AVERAGED_MEASURES)} FROM {FINITE_LINES})
    ON {", ".join(AVERAGED_MEASURES)} INTO NAME measure VALUE amount
), per_transaction AS (
    SELECT client_id, measure, avg(amount) AS v
    FROM long
    WHERE client_id IS NOT NULL AND transaction_id IS NOT NULL
    GROUP BY client_id, measure, transaction_id
)
SELECT client_id, measure, count(*) AS n_transactions,
       {_snap_to_zero_sql("avg(v)", "mean_value")}, {_snap_to_zero_sql("max(v)", "max_value")},
       {_snap_to_zero_sql("min(v)", "min_value")}, {_snap_to_zero_sql("stddev_samp(v)", "std_value")}
FROM per_transaction
GROUP BY client_id, measure
"""
