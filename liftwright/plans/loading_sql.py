"""DuckDB reference queries for parsing and validating raw CSV feeds."""

from pyspark.sql.types import StructType

from liftwright.sources.schemas import CARDHOLDERS_SCHEMA, PURCHASES_SCHEMA

_FIELD = '"(?:[^"]|"")*"|[^",]*'
_INTEGER = r"[+-]?\d+"
_NUMBER = r"[+-]?\d+(\.\d+)?([eE][+-]?\d+)?"

# SQL templates that cast the raw field ``{0}`` to each type, returning null for invalid values.
_VALUE_OF = {
    "string": "{0}",
    "int": f"CASE WHEN regexp_full_match({{0}}, '{_INTEGER}') THEN try_cast({{0}} AS INT) END",
    "double": (
        f"CASE WHEN regexp_full_match({{0}}, '{_NUMBER}') AND isfinite(try_cast({{0}} AS DOUBLE)) "
        "THEN try_cast({0} AS DOUBLE) END"
    ),
    "timestamp_ntz": (
        "CASE WHEN strftime(try_cast({0} AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = {0} "
        "AND length({0}) = 19 AND {0} >= '0001' THEN try_cast({0} AS TIMESTAMP) END"
    ),
}


def _parse_records_sql(feed: str, schema: StructType) -> str:
    """Build a subquery that parses each record into a ``fields`` list, which is null for malformed records."""
    unquote_expr = (
        """CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END"""
    )
    return f"""(
        SELECT *, CASE WHEN regexp_full_match(line_text || ',', '(?:(?:{_FIELD}),){{{len(schema)}}}') THEN
            [nullif(nullif(nullif({unquote_expr}, ''), 'NA'), 'NaN')
             FOR f IN regexp_extract_all(line_text || ',', '({_FIELD}),', 1)] END AS fields
        FROM {feed}
        WHERE line_text NOT IN ('', '{",".join(schema.names)}')
    )"""


def _validate_records_sql(feed: str, schema: StructType, key: str | None = None) -> str:
    """Build a subquery that adds typed columns and a rejection ``reason``, which is null for valid records."""
    raw_fields = {
        name: f"fields[{position}]"
        for position, name in enumerate(schema.names, start=1)
    }
    cast_exprs = [
        f"{_VALUE_OF[f.dataType.simpleString()].format(raw_fields[f.name])} AS {f.name}"
        for f in schema
    ]
    rejection_cases = [
        f"WHEN {name} IS NULL AND ({raw_fields[name]} IS NOT NULL OR {name == key}) THEN '{name}'"
        for name in raw_fields
    ]
    return f"""(
        SELECT *, CASE WHEN fields IS NULL THEN 'shape' {" ".join(rejection_cases)} END AS reason
        FROM (SELECT *, {", ".join(cast_exprs)} FROM {_parse_records_sql(feed, schema)})
    )"""


CHECKED_CARDHOLDERS = _validate_records_sql(
    "cardholder_feed", CARDHOLDERS_SCHEMA, key="client_id"
)
CHECKED_PURCHASES = _validate_records_sql("purchase_feed", PURCHASES_SCHEMA)

CSV_SCAN_KEYED = f"""
SELECT {", ".join(CARDHOLDERS_SCHEMA.names)}, line_id
FROM {CHECKED_CARDHOLDERS}
WHERE reason IS NULL
QUALIFY line_id = max(line_id) OVER (PARTITION BY client_id)
"""

CSV_SCAN_FACTS = f"SELECT line_id, {', '.join(PURCHASES_SCHEMA.names)} FROM {CHECKED_PURCHASES} WHERE reason IS NULL"

CSV_REJECTED_LINES = " UNION ALL ".join(
    f"SELECT '{feed}' AS feed, line_id, file_name, reason, line_text FROM {subquery} WHERE reason IS NOT NULL"
    for feed, subquery in {
        "cardholder_feed": CHECKED_CARDHOLDERS,
        "purchase_feed": CHECKED_PURCHASES,
    }.items()
)

CSV_INFER_TYPES = (
    f"WITH records AS {_parse_records_sql('purchase_feed', PURCHASES_SCHEMA)} "
    + " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, {position} AS position,
           count(*) - count(f) AS n_null,
           count(*) FILTER (regexp_full_match(f, '{_INTEGER}')) AS n_integer,
           count(*) FILTER (regexp_full_match(f, '{_NUMBER}')) - n_integer AS n_decimal,
           count(f) - n_integer - n_decimal AS n_text,
           CASE WHEN n_text > 0 THEN 'string' WHEN count(*) > 0 AND n_integer = count(*) THEN 'bigint' ELSE 'double'
           END AS inferred_type
    FROM (SELECT fields[{position}] AS f FROM records WHERE fields IS NOT NULL)
    """ for position, name in enumerate(PURCHASES_SCHEMA.names, start=1))
)
