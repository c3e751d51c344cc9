"""DuckDB reference queries for type narrowing and dictionary encoding."""

from liftwright.plans.inspection_sql import COLUMN_RANGES
from liftwright.sources.schemas import (
    INPUT_SCHEMAS,
    PURCHASE_ID_COLUMNS,
    PURCHASE_MEASURES,
    PURCHASES_SCHEMA,
)

_DECLARED = ", ".join(
    f"('{table}', '{field.name}', '{field.dataType.simpleString()}')"
    for table in INPUT_SCHEMAS
    for field in INPUT_SCHEMAS[table]
)


def _compact(name: str) -> str:
    if name in PURCHASE_ID_COLUMNS:
        code_sql = f"dense_rank() OVER (ORDER BY {name} NULLS LAST) - 1"
        return f"CASE WHEN {name} IS NULL THEN -1 ELSE {code_sql} END AS {name.replace('_id', '_code')}"
    if name in PURCHASE_MEASURES:
        return f"CASE WHEN isfinite({name}) AND abs({name}) <= 3.4028234663852886e38 THEN {name}::FLOAT END AS {name}"
    return name


NARROW_TYPES = f"""
SELECT table_name, column_name, from_type,
       CASE WHEN from_type = 'string' THEN 'category'
            WHEN min_value IS NULL THEN from_type
            WHEN from_type = 'double'
                THEN CASE WHEN greatest(-min_value, max_value) < 3.4028234663852886e38 THEN 'float' ELSE 'double' END
            WHEN min_value > -128 AND max_value < 127 THEN 'tinyint'
            WHEN min_value > -32768 AND max_value < 32767 THEN 'smallint'
            WHEN min_value > -2147483648 AND max_value < 2147483647 THEN 'int'
            ELSE 'bigint'
       END AS to_type
FROM (VALUES {_DECLARED}) declared(table_name, column_name, from_type)
LEFT JOIN ({COLUMN_RANGES}) USING (table_name, column_name)
"""

DICTIONARY_ENCODE = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, {name} AS value, row_number() OVER (ORDER BY {name}) - 1 AS code, count(*) AS n_rows
    FROM purchases
    WHERE {name} IS NOT NULL
    GROUP BY {name}
    """ for name in PURCHASE_ID_COLUMNS)

COMPACT_PURCHASES = (
    f"SELECT {', '.join(map(_compact, PURCHASES_SCHEMA.names))} FROM purchases"
)
