"""Job execution helpers, with intermediate results that survive executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

T = TypeVar("T")

# Per session and config key: the original value, followed by the active overrides in order.
_overrides: dict[tuple[SparkSession, str], dict[object, str | None]] = {}
_overrides_lock = threading.Lock()


def shared_folder(spark: SparkSession) -> str:
    """Return the shared directory configured for intermediate results.

    Falls back to a temporary directory only in local mode, where all tasks share a filesystem.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="candlemill-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` so that downstream actions and retries all see the same result."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of the context. Lost partitions are recomputed.

    A DataFrame that the caller has already cached stays cached on exit.
    """
    if rows.is_cached:
        yield rows
        return
    rows = rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent actions concurrently to use cores that would otherwise be idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily set a session config, unless the user has already set it."""
    if spark.conf.get(key, None) is not None:
        yield
        return
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key)


@contextmanager
def overriding(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a session config, then restore its original value.

    Contexts in different threads may exit in any order. The latest active override applies.
    """
    token = object()
    with _overrides_lock:
        values = _overrides.setdefault((spark, key), {None: spark.conf.get(key, None)})
        values[token] = value
    try:
        with _overrides_lock:
            _apply_latest_override(spark, key, values)
        yield
    finally:
        with _overrides_lock:
            del values[token]
            if len(values) == 1:
                del _overrides[spark, key]
            _apply_latest_override(spark, key, values)


def _apply_latest_override(
    spark: SparkSession, key: str, values: dict[object, str | None]
) -> None:
    *_, latest_value = values.values()
    if latest_value is None:
        spark.conf.unset(key)
    else:
        spark.conf.set(key, latest_value)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Within the context, have Spark delete each action's shuffle files as soon as it finishes."""
    return setting(spark, SHUFFLE_CLEANUP_SETTING, "true")
