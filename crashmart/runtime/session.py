"""Spark session creation and configuration."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

_DEFAULT_SETTINGS = {
    "spark.app.name": "crashmart",
    "spark.ui.enabled": "false",
    # A load has more stages than the default codegen cache holds, forcing recompilation per batch.
    "spark.sql.codegen.cache.maxEntries": "1000",
}

# Number of active ``default_settings`` contexts using each applied setting.
_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_ref_counts_lock = Lock()


def create_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Create a session with the Spark UI disabled, leaving resource sizing to the cluster config.

    No job depends on these settings, so any other session also works.
    """
    return SparkSession.builder.config(
        map=_DEFAULT_SETTINGS | dict(settings or {})
    ).getOrCreate()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any of ``settings`` that are not already set on the session.

    If contexts overlap, e.g. across threads, a setting keeps its first value until the last
    context exits.
    """
    with _ref_counts_lock:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        acquired_keys = [
            key for key in settings if key in unset_keys or _ref_counts[spark, key]
        ]
        _ref_counts.update((spark, key) for key in acquired_keys)
    try:
        yield
    finally:
        with _ref_counts_lock:
            for key in acquired_keys:
                _ref_counts[spark, key] -= 1
                if not _ref_counts[spark, key]:
                    del _ref_counts[spark, key]
                    spark.conf.unset(key)
