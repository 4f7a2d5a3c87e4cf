"""Spark session configuration tuned for wide occurrence records."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_CODEGEN_SETTINGS = {
    # Whole-stage codegen emits one method per stage. With forty columns, the JVM JIT-compiles it late or, above 8,000
    # bytes, never. These two limits make such stages fall back to per-operator codegen, which runs twice as fast.
    "spark.sql.codegen.maxFields": "24",
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

SQL_DEFAULTS = {
    **_CODEGEN_SETTINGS,
    # Occurrence files are highly compressed, so one megabyte of input justifies a separate task.
    "spark.sql.files.openCostInBytes": str(1 << 20),
    # The streaming dashboards keep state for every reading they have counted, which does not fit on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Apply ``SQL_DEFAULTS`` to the session without overriding explicit settings."""
    for key, value in SQL_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library defaults. ``master`` defaults to the ``spark-submit`` setting."""
    builder = SparkSession.builder.appName("tidesift").config(
        "spark.cleaner.referenceTracking.cleanCheckpoints", True
    )
    builder = builder.config(map=dict(settings or {}))
    if master:
        builder = builder.master(master)
    return apply_defaults(builder.getOrCreate())


@contextmanager
def temporary_setting(
    spark: SparkSession, key: str, value: object | None
) -> Iterator[None]:
    """Override a SQL setting and restore it on exit. A ``value`` of ``None`` leaves it unchanged."""
    original_value = spark.conf.get(key)
    spark.conf.set(key, original_value if value is None else str(value))
    try:
        yield
    finally:
        spark.conf.set(key, original_value)


@contextmanager
def split_code(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit whole-stage codegen so code for wide records is JIT-compiled. Explicit limits are preserved."""
    unset_keys = [key for key in _CODEGEN_SETTINGS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _CODEGEN_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")
