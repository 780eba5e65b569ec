"""Spark session configuration."""

from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock
from weakref import WeakKeyDictionary

from pyspark.sql import SparkSession

# The JVM does not JIT-compile methods over 8,000 bytes. Spark only avoids them if configured to.
CODEGEN_CONF = {"spark.sql.codegen.hugeMethodLimit": "8000"}

_DEFAULT_CONF = {
    **CODEGEN_CONF,
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_CONF_OVERRIDE_LOCK = Lock()
_CONF_OVERRIDE_REF_COUNTS: WeakKeyDictionary[SparkSession, Counter] = (
    WeakKeyDictionary()
)


def build_session(
    app_name: str = "lauter", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended config, extended or overridden by ``settings``.

    The library works with any session. Master, memory and storage credentials are left to
    ``spark-submit`` and ``spark-defaults.conf``.
    """
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**_DEFAULT_CONF, **(settings or {})}).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def preferring(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply SQL settings within a ``with`` block, skipping any already set on the session.

    Blocks may overlap across threads. Each setting is reference-counted and is unset when the last
    block using it exits.
    """
    with _CONF_OVERRIDE_LOCK:
        ref_counts = _CONF_OVERRIDE_REF_COUNTS.setdefault(spark, Counter())
        acquired = [
            key
            for key in settings
            if ref_counts[key] or spark.conf.get(key, None) is None
        ]
        for key in acquired:
            if not ref_counts[key]:
                spark.conf.set(key, settings[key])
        ref_counts.update(acquired)
    try:
        yield
    finally:
        with _CONF_OVERRIDE_LOCK:
            ref_counts.subtract(acquired)
            for key in acquired:
                if not ref_counts[key]:
                    spark.conf.unset(key)
