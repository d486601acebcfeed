"""Spark session helpers with recommended defaults. The library works with any session."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# The JVM does not JIT-compile methods above this size, which codegen can exceed on wide tables.
CODEGEN_CONF = {"spark.sql.codegen.hugeMethodLimit": "8000"}

DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    **CODEGEN_CONF,
    # Recording the Python call site of every expression dominates the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# TCP adds latency to every round trip to a Python worker, and tree training makes thousands. On a
# cluster this setting also needs `spark.python.unix.domain.socket.dir` to be a short path.
SINGLE_MACHINE_DEFAULTS = {"spark.python.unix.domain.socket.enabled": "true"}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Omit `master` to use the value from `spark-submit`."""
    defaults = DEFAULTS | (
        SINGLE_MACHINE_DEFAULTS if str(master).startswith("local") else {}
    )
    builder = SparkSession.builder.appName("flatwise").config(
        map={**defaults, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override SQL settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
