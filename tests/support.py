"""Helpers for building small tables and for comparing results."""

from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from liftwright.sources.schemas import INPUT_SCHEMAS, REJECTED_LINES_SCHEMA

FEED_SCHEMA = StructType(
    [field for field in REJECTED_LINES_SCHEMA if field.name != "reason"]
)
SCHEMAS = {
    **INPUT_SCHEMAS,
    "purchase_feed": FEED_SCHEMA,
    "cardholder_feed": FEED_SCHEMA,
}

# Force multi-partition shuffles and disable automatic broadcast joins to mimic large inputs.
MULTI_PARTITION_SETTINGS = {
    "spark.sql.shuffle.partitions": "7",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
DST_TIMEZONE_SETTINGS = {"spark.sql.session.timeZone": "America/New_York"}


def make_arrow_table(name: str, rows: Iterable[Mapping | tuple]) -> pa.Table:
    """Build an Arrow input table from tuples or dicts. Columns missing from a dict are null."""
    schema = SCHEMAS[name]
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_input_dataframe(
    spark: SparkSession, name: str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows), SCHEMAS[name])


def write_tables(folder: Path, **tables: Iterable[Mapping | tuple]) -> str:
    """Write every input table to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with the Parquet tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            # Parquet statistics exclude NaN, so without can_have_nan DuckDB would assume there are none.
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}', can_have_nan = true)"
            )
        return pa.table(connection.sql(sql))


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples, sorted with nulls last."""
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is None, value) for value in row],
    )


def collect_by_key(df: DataFrame, *keys: str) -> dict:
    """Collect all rows into a dict indexed by the key columns, asserting that each key is unique."""
    rows = df.collect()
    rows_by_key = {
        row[keys[0]] if len(keys) == 1 else tuple(row[key] for key in keys): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows, ignoring row order and floating-point summation error in doubles."""
    left, right = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert [(f.name, f.type) for f in left.schema] == [
        (f.name, f.type) for f in right.schema
    ]
    assert left.num_rows == right.num_rows
    double_columns = [
        field.name for field in left.schema if pa.types.is_float64(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(left.column_names, key=double_columns.__contains__)
    ]
    left, right = left.sort_by(sort_keys), right.sort_by(sort_keys)
    for name in left.column_names:
        if name in double_columns:
            assert left[name].is_null().equals(right[name].is_null()), name
            np.testing.assert_allclose(
                left[name].to_numpy(), right[name].to_numpy(), 1e-9, 1e-15, err_msg=name
            )
        else:
            assert left[name].equals(right[name]), name


def brute_force_uplift(clients: list[tuple], rate: float) -> tuple:
    """Return arm sizes, top-k sizes, top-k purchase rates and uplift for ``(id, score, flag, target)`` rows."""

    def rank_key(client: tuple) -> tuple:
        score_missing = client[1] is None or client[1] != client[1]
        return score_missing, 0 if score_missing else -client[1], client[0]

    arm_targets = [
        [client[3] for client in sorted(clients, key=rank_key) if client[2] == flag]
        for flag in (1, 0)
    ]
    top_k_targets = [targets[: int(len(targets) * rate)] for targets in arm_targets]
    rates = [
        sum(targets) / len(targets) if targets else None for targets in top_k_targets
    ]
    return (
        *map(len, arm_targets),
        *map(len, top_k_targets),
        *rates,
        None if None in rates else rates[0] - rates[1],
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)
