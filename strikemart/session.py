"""SparkSession utilities. These settings do not affect results, so any session can be used."""

import threading
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from functools import cached_property

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Capturing a Python call site for every expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One mart build generates several times the default codegen cache limit of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The jobs add no artifacts, and a per-session class loader adds overhead to code generation.
    "spark.sql.artifact.isolation.enabled": "false",
}

# The size Spark reports for a source with no size statistics, such as a database table.
_UNKNOWN_BYTES = 2**63 - 1

_setting_ref_counts: Counter = Counter()
_setting_lock = threading.Lock()


def get_session(
    master: str | None = None, settings: Mapping | None = None
) -> SparkSession:
    """Return the active session or create one. `master` defaults to the spark-submit value."""
    if active := SparkSession.getActiveSession():
        return active
    builder = SparkSession.builder.appName("strikemart")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def estimated_bytes(df: DataFrame) -> int:
    """Return Catalyst's size estimate: file size for tables, an overestimate for aggregates."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def source_bytes(df: DataFrame) -> int:
    """Return the file size of the largest stored table that `df` reads, or 0 if there is none."""
    leaf_seq = df._jdf.queryExecution().analyzed().collectLeaves()
    leaves = [leaf_seq.apply(i) for i in range(leaf_seq.size())]
    sizes = [
        leaf.stats().sizeInBytes()
        for leaf in leaves
        if leaf.nodeName() == "LogicalRelation"
    ]
    return max((size for size in sizes if size < _UNKNOWN_BYTES), default=0)


def broadcast_threshold(spark: SparkSession) -> int:
    """`spark.sql.autoBroadcastJoinThreshold` in bytes."""
    return spark._jconf.autoBroadcastJoinThreshold()


@contextmanager
def default_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily set a Spark config option, unless the session already sets it explicitly.

    The setting is reference-counted so contexts can overlap across threads. The last context
    to exit unsets it.
    """
    with _setting_lock:
        is_managed = (
            _setting_ref_counts[spark, key] > 0 or spark.conf.get(key, None) is None
        )
        if is_managed:
            _setting_ref_counts[spark, key] += 1
            spark.conf.set(key, value)
    try:
        yield
    finally:
        if is_managed:
            with _setting_lock:
                _setting_ref_counts[spark, key] -= 1
                if not _setting_ref_counts[spark, key]:
                    del _setting_ref_counts[spark, key]
                    spark.conf.unset(key)


def force_skew_join_optimization(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily make AQE split skewed join partitions, even if that adds a later shuffle."""
    return default_setting(spark, "spark.sql.adaptive.forceOptimizeSkewedJoin", "true")


def run_concurrently(spark: SparkSession, *tasks: Callable[[], object]) -> list:
    """Run independent Spark jobs concurrently so that stragglers do not leave executors idle.

    Waits for all tasks, then returns their results in order or raises a failed task's exception.
    """
    with ThreadPoolExecutor(len(tasks)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
    return [future.result() for future in futures]


class locked_cached_property(cached_property):
    """Thread-safe cached property for `run_concurrently`: one thread computes while others wait."""

    def __get__(self, instance: object, kind: type | None = None) -> object:
        if instance is None:
            return self
        new_future = Future()
        future = vars(instance).setdefault(f"_built_{self.attrname}", new_future)
        if future is new_future:
            try:
                future.set_result(self.func(instance))
            except BaseException as error:
                future.set_exception(error)
        return future.result()
