"""SparkSession setup and concurrent execution of independent Spark actions."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # One load or micro-batch generates more classes than the default cache of 100 can hold.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every expression doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

_MAX_FILE_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"
_unsorted_writes: Counter[SparkSession] = Counter()
_unsorted_writes_lock = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the library's settings. ``master`` defaults to spark-submit's value."""
    builder = SparkSession.builder.appName("caretally").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_in_parallel(
    spark: SparkSession,
    actions: Iterable[Callable[[], T]],
    max_workers: int | None = None,
) -> list[T]:
    """Run independent actions concurrently and return their results in input order.

    Overlapping jobs keeps executors busy while one job's last tasks finish. All actions complete
    before the first failure is raised, so none keeps writing afterwards.
    """
    actions = list(actions)
    with ThreadPoolExecutor(max_workers=max_workers or max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


@contextmanager
def writing_unsorted(spark: SparkSession) -> Iterator[None]:
    """Temporarily allow 64 concurrent file writers per task to avoid sorting by partition.

    Safe to use from multiple threads. A limit already configured on the session is left unchanged.
    """
    with _unsorted_writes_lock:
        owns_setting = (
            spark in _unsorted_writes or spark.conf.get(_MAX_FILE_WRITERS_KEY) == "0"
        )
        if owns_setting:
            spark.conf.set(_MAX_FILE_WRITERS_KEY, "64")
            _unsorted_writes[spark] += 1
    try:
        yield
    finally:
        if owns_setting:
            with _unsorted_writes_lock:
                _unsorted_writes[spark] -= 1
                if not _unsorted_writes[spark]:
                    del _unsorted_writes[spark]
                    spark.conf.unset(_MAX_FILE_WRITERS_KEY)
