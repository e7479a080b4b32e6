"""A Spark session tuned for retention jobs. The library works with any other session too."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # AQE renders the plan as text on every re-plan, even with the Spark UI disabled.
    "spark.sql.ui.explainMode": "simple",
    # Capturing the call site of every column expression dominates the cost of building a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A run compiles several stages per table, far more than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "4000",
}

_conf_lock = Lock()
_conf_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_original_conf_values: dict[tuple[SparkSession, str], str | None] = {}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``conf`` overrides the defaults."""
    builder = SparkSession.builder.appName("ebbtide")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(conf or {})}).getOrCreate()


@contextmanager
def held_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily set session configs, restoring each when the last thread using it is done."""
    with _conf_lock:
        for key, value in settings.items():
            _original_conf_values.setdefault((spark, key), spark.conf.get(key, None))
            spark.conf.set(key, value)
            _conf_ref_counts[spark, key] += 1
    try:
        yield
    finally:
        with _conf_lock:
            _conf_ref_counts.subtract((spark, key) for key in settings)
            for key in [key for key in settings if not _conf_ref_counts[spark, key]]:
                del _conf_ref_counts[spark, key]
                if (original := _original_conf_values.pop((spark, key))) is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, original)
