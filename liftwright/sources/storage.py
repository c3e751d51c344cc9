"""Parquet tables and working directories on the cluster's shared file system.

This module never deletes data. A rerun writes to a staging directory and swaps the output in only when it is
complete. The previous output is archived in a sibling ``_replaced`` directory, so earlier versions stay available.
"""

import logging
import tempfile
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from liftwright.errors import SettingsMismatchError
from liftwright.session import run_concurrently

log = logging.getLogger(__name__)

CHECKPOINT_SETTING = "spark.checkpoint.dir"
REPLACED_FOLDER = "_replaced"

_SUCCESS_MARKER = "_SUCCESS"
_SUCCESS_MARKER_SETTING = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def table_path(data_dir: str, name: str) -> str:
    """Return an input table's path, ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table."""
    return spark.read.parquet(table_path(data_dir, name))


def read_tables(
    spark: SparkSession, data_dir: str, *names: str
) -> dict[str, DataFrame]:
    """Read several input tables into a dict keyed by name."""
    return {name: read_table(spark, data_dir, name) for name in names}


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so that Spark knows its size and needs no Python worker."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="liftwright-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def resolve_output_dir(spark: SparkSession, output_dir: str | None, label: str) -> str:
    """Log and return ``output_dir``, falling back to a new path under the checkpoint directory."""
    if output_dir:
        log.info("The %s output goes to %s.", label, output_dir)
        return output_dir
    fallback_dir = f"{get_checkpoint_dir(spark)}/{label}-{uuid.uuid4().hex}"
    log.warning(
        "No folder was named, so the %s output goes to %s and expires with the checkpoints.",
        label,
        fallback_dir,
    )
    return fallback_dir


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage so that its partitions survive executor loss."""
    get_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of the block."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()


def store(frame: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write a Parquet table, replacing any existing one, and read it back."""
    with replacing(frame.sparkSession, path) as write_path:
        frame.write.option(_SUCCESS_MARKER_SETTING, True).partitionBy(
            *partition_by
        ).parquet(write_path)
    return (
        frame.sparkSession.read.schema(frame.schema)
        .parquet(path)
        .select(*frame.columns)
    )


def write_tables_concurrently(
    tables: Mapping[str, DataFrame], data_dir: str
) -> dict[str, DataFrame]:
    """Write several tables concurrently, in the layout that ``read_table`` expects."""
    spark = next(iter(tables.values())).sparkSession
    return run_concurrently(
        spark,
        {
            name: partial(store, tables[name], table_path(data_dir, name))
            for name in tables
        },
    )


def record_or_validate_settings(
    spark: SparkSession, folder: str, **settings: object
) -> None:
    """Record the settings on the first run in a directory, and raise if a later run's settings differ."""
    requested = repr(settings)
    if "settings" not in list_committed_tables(spark, folder):
        store(
            create_small_dataframe(spark, [(requested,)], "settings string"),
            f"{folder}/settings",
        )
    elif (recorded := spark.read.parquet(f"{folder}/settings").first()[0]) != requested:
        raise SettingsMismatchError(
            f"{folder} was started with {recorded}. Use a new folder for {requested}."
        )


@contextmanager
def staged(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a new staging directory for related outputs, and move them into ``folder`` if the block succeeds."""
    run_id = uuid.uuid4().hex
    staging_dir = f"{folder}/_draft-{run_id}"
    fs, staging_path = _get_filesystem_and_path(spark, staging_dir)
    fs.mkdirs(staging_path)
    yield staging_dir
    for name in list_directory(spark, staging_dir):
        if exists(spark, f"{folder}/{name}"):
            _move(
                spark, f"{folder}/{name}", f"{folder}/{REPLACED_FOLDER}/{name}.{run_id}"
            )
        _move(spark, f"{staging_dir}/{name}", f"{folder}/{name}")
    # Non-recursive delete: removes only the now-empty staging directory created above.
    fs.delete(staging_path, False)


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a write path for one output, leaving any existing output in place until the block succeeds."""
    if not exists(spark, path):
        yield path
        return
    _, hadoop_path = _get_filesystem_and_path(spark, path)
    with staged(spark, str(hadoop_path.getParent()) or ".") as staging_dir:
        yield f"{staging_dir}/{hadoop_path.getName()}"


def list_directory(spark: SparkSession, folder: str) -> list[str]:
    """List the names of the files and subdirectories directly under ``folder``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether the path exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isDirectory(hadoop_path)


def list_committed_tables(spark: SparkSession, folder: str) -> list[str]:
    """List the names of the tables directly under ``folder`` that have a ``_SUCCESS`` marker."""
    fs, pattern = _get_filesystem_and_path(spark, f"{folder}/*/{_SUCCESS_MARKER}")
    return [
        marker.getPath().getParent().getName()
        for marker in fs.globStatus(pattern) or ()
    ]


def _move(spark: SparkSession, source: str, destination: str) -> None:
    (fs, src_path), (_, dst_path) = _get_filesystem_and_path(
        spark, source
    ), _get_filesystem_and_path(spark, destination)
    if not (fs.mkdirs(dst_path.getParent()) and fs.rename(src_path, dst_path)):
        raise OSError(f"Cannot move {source} to {destination}.")


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )
