"""SparkSession creation and default configuration for the jobs."""

from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column expression slows down plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # No job ships classes, and per-session class loaders force every stream to recompile its code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

SQL_DEFAULTS = {
    # Split skewed join keys across tasks even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

_SETTINGS_LOCK = Lock()
# Number of active temporary_defaults contexts using each (session id, config key) pair.
_setting_ref_counts: Counter[tuple[int, str]] = Counter()


def local_settings(cores: int) -> dict[str, str]:
    """Return settings tuned for local mode and inputs of a few gigabytes."""
    return {
        "spark.master": f"local[{cores}]",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(cores),
        "spark.sql.files.openCostInBytes": "512k",
    }


def create_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Cluster size and storage credentials come from spark-submit."""
    builder = SparkSession.builder.appName("landfall")
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    _apply_defaults(spark, SQL_DEFAULTS)
    return spark


@contextmanager
def temporary_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys.

    Keys are reference-counted across threads and unset when the last context using them exits.
    """
    with _SETTINGS_LOCK:
        applied_keys = _apply_defaults(spark, settings)
        tracked_keys = [
            key
            for key in settings
            if key in applied_keys or _setting_ref_counts[id(spark), key]
        ]
        _setting_ref_counts.update((id(spark), key) for key in tracked_keys)
    try:
        yield
    finally:
        with _SETTINGS_LOCK:
            for key in tracked_keys:
                _setting_ref_counts[id(spark), key] -= 1
                if not _setting_ref_counts[id(spark), key]:
                    del _setting_ref_counts[id(spark), key]
                    spark.conf.unset(key)


def _apply_defaults(spark: SparkSession, settings: Mapping[str, str]) -> list[str]:
    """Apply the settings not already set on the session and return their keys."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys
