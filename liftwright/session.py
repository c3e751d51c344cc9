"""Helpers for configuring Spark sessions and running independent jobs concurrently."""

from collections.abc import Callable, Hashable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import RLock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Key = TypeVar("Key", bound=Hashable)
Result = TypeVar("Result")

MAX_PARALLEL_JOBS = 8

# Optional, and only read at session startup. The jobs leave many checkpoints behind, generate more
# classes than Spark caches by default, add no per-session jars, and build thousands of columns.
SESSION_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SETTINGS_LOCK = RLock()


def create_local_session(cores: int = 8, memory: str = "8g") -> SparkSession:
    """Create a local-mode session for tests and experiments. On a cluster, use ``spark-submit``."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("liftwright")
        .config("spark.driver.memory", memory)
        .config("spark.sql.shuffle.partitions", cores)
        .config("spark.sql.session.timeZone", "UTC")
        .config(map=SESSION_SETTINGS)
        .config("spark.ui.enabled", False)
        .config("spark.ui.showConsoleProgress", False)
        .getOrCreate()
    )


def run_concurrently(
    spark: SparkSession, jobs: Mapping[Key, Callable[[], Result]]
) -> dict[Key, Result]:
    """Run independent Spark actions concurrently and return their results by key.

    An iterative fit leaves executors idle between iterations; running several at once improves utilisation.
    Each job inherits the caller's job group and tags, so cancelling the caller cancels them all.
    """
    with ThreadPoolExecutor(MAX_PARALLEL_JOBS) as pool:
        futures = {
            key: pool.submit(inheritable_thread_target(spark)(job))
            for key, job in jobs.items()
        }
        return {key: future.result() for key, future in futures.items()}


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    with _SETTINGS_LOCK:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
