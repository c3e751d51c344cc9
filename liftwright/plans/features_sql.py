"""DuckDB reference queries for the client features.

Each feature family and time window has its own subquery that filters before aggregating. This follows
the feature definitions directly and is used to validate the fused Spark plan.
"""

from collections.abc import Iterator, Sequence

from liftwright.features.catalog import ALL_FEATURES, SELECTED_FEATURES
from liftwright.plans.purchases_sql import IS_RECENT, cleaned_lines_sql

# Feature family -> (grouping key within each client, aggregate expression, whether to log-transform the statistics).
_FAMILIES = {
    "purch_sum": ("transaction_id", "avg(purchase_sum)", True),
    "product_uni": ("store_id", "count(DISTINCT product_id)", True),
    "product_quant": ("transaction_id", "coalesce(sum(product_quantity), 0)", True),
    "reg_rec": ("transaction_id", "avg(regular_points_received)", False),
    "exp_rec": ("transaction_id", "avg(express_points_received)", False),
    "reg_spent": ("transaction_id", "avg(regular_points_spent)", False),
    "exp_spent": ("transaction_id", "avg(express_points_spent)", False),
    "uniq_prod_by_trunc": ("transaction_id", "count(DISTINCT product_id)", True),
    "trn_sum_from_iss": ("transaction_id", "avg(trn_sum_from_iss)", True),
    "trn_sum_from_red": ("transaction_id", "avg(trn_sum_from_red)", True),
}
_STATISTICS = {"": "avg", "_max": "max", "_min": "min", "_std": "stddev_samp"}
_WINDOWS = {"": "all_lines", "last_": "recent_lines"}

CLIENT_PROFILE = """
SELECT client_id,
       (gender IS NOT DISTINCT FROM 'M')::INT AS gender_M,
       (gender IS NOT DISTINCT FROM 'F')::INT AS gender_F,
       (gender IS NOT DISTINCT FROM 'U')::INT AS gender_U,
       coalesce(age, 0) AS age,
       coalesce(epoch_us(first_issue_date) / 1e6, -9223372036.854776e0) AS first_issue_time,
       coalesce(epoch_us(first_redeem_date) / 1e6, -9223372036.854776e0) AS first_redeem_time,
       first_redeem_time - first_issue_time AS issue_redeem_delay,
       day(first_issue_date)::INT AS first_issue_day,
       month(first_issue_date)::INT AS first_issue_month,
       year(first_issue_date)::INT AS first_issue_year,
       day(first_redeem_date)::INT AS first_redeem_day,
       month(first_redeem_date)::INT AS first_redeem_month,
       year(first_redeem_date)::INT AS first_redeem_year
FROM cardholders
"""


def _truncate_to_bigint_sql(agg_func: str, logged: bool) -> str:
    expr = f"round({agg_func}(v::DOUBLE), 9)"
    return f"coalesce(trunc({f'CASE WHEN {expr} > 0 THEN ln({expr}) END' if logged else expr}), 0)::BIGINT"


def _iter_aggregate_blocks() -> Iterator[tuple[dict[str, str], str]]:
    """Yield (aggregate expressions by alias, source relation) for each per-client subquery."""
    for prefix, table in _WINDOWS.items():
        subquery_template = f"(SELECT client_id, {{1}} AS v FROM {table} WHERE {{0}} IS NOT NULL GROUP BY client_id, {{0}})"
        yield {f"{prefix}count_all_purschases": "count(*)"}, table
        yield {f"{prefix}count_all_stores": "count(DISTINCT store_id)"}, table
        yield {f"{prefix}lovely_prod_count": "max(v)"}, subquery_template.format(
            "product_id", "count(*)"
        )
        for family, (group_key, agg_expr, log_scale) in _FAMILIES.items():
            columns = {
                prefix + family + suffix: _truncate_to_bigint_sql(agg_func, log_scale)
                for suffix, agg_func in _STATISTICS.items()
            }
            yield columns, subquery_template.format(group_key, agg_expr)


def features_sql(
    names: Sequence[str], purchases: str = "purchases", clients: str = CLIENT_PROFILE
) -> str:
    """Build a query that computes the named features for ``clients`` from ``purchases``."""
    joins = [
        f"LEFT JOIN (SELECT client_id, {', '.join(f'{expr} AS {name}' for name, expr in columns.items())} "
        f"FROM {source} GROUP BY client_id) USING (client_id)\n"
        for columns, source in _iter_aggregate_blocks()
        if columns.keys() & set(names)
    ]
    return f"""
    WITH all_lines AS {cleaned_lines_sql("isfinite", purchases)},
         recent_lines AS (SELECT * FROM all_lines WHERE {IS_RECENT})
    SELECT client_id, {", ".join(names)} FROM ({clients}) {"".join(joins)}
    """


def get_family_feature_names(*families: str) -> list[str]:
    """Return the feature names for the given families, with full-history features first."""
    return [
        prefix + family + suffix
        for prefix in _WINDOWS
        for family in families
        for suffix in _STATISTICS
    ]


ACTIVITY_NAMES = [
    prefix + name
    for prefix in _WINDOWS
    for name in ("count_all_purschases", "count_all_stores")
]

FEATURE_TABLE = features_sql(SELECTED_FEATURES)
FEATURE_TABLE_FULL = features_sql(ALL_FEATURES)
ACTIVITY_FEATURES = features_sql(ACTIVITY_NAMES)
BASKET_VALUE_FEATURES = features_sql(get_family_feature_names("purch_sum"))
BASKET_UNIT_FEATURES = features_sql(get_family_feature_names("product_quant"))
BASKET_VARIETY_FEATURES = features_sql(get_family_feature_names("uniq_prod_by_trunc"))
STORE_VARIETY_FEATURES = features_sql(get_family_feature_names("product_uni"))
POINTS_FEATURES = features_sql(
    get_family_feature_names("reg_rec", "exp_rec", "reg_spent", "exp_spent")
)
LINE_AMOUNT_FEATURES = features_sql(
    get_family_feature_names("trn_sum_from_iss", "trn_sum_from_red")
)
FAVOURITE_PRODUCT_FEATURES = features_sql(
    ["lovely_prod_count", "last_lovely_prod_count"]
)

TRAINING_MATRIX = f"""
SELECT client_id, treatment_flg, target, {", ".join(f"coalesce({name}, 0)::DOUBLE AS {name}" for name in SELECTED_FEATURES)}
FROM uplift_train JOIN ({FEATURE_TABLE}) USING (client_id)
"""
