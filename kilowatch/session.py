"""SparkSession helpers for running jobs from the command line. The library also works with any other session."""

import re
from collections.abc import Mapping

from pyspark.sql import SparkSession


def session_builder(name: str = "kilowatch") -> SparkSession.Builder:
    """Return a session builder that leaves master, memory, partitions and ``spark.checkpoint.dir`` to the cluster config."""
    return (
        SparkSession.builder.appName(name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Capturing the Python call site costs about a dozen JVM calls per column expression.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
    )


def with_settings(spark: SparkSession, overrides: Mapping[str, object]) -> SparkSession:
    """Return a new session with the config of ``spark`` plus ``overrides``. The original session is unchanged."""
    session = spark.newSession()
    for key, value in [
        *spark.conf.getAll.items() - session.conf.getAll.items(),
        *overrides.items(),
    ]:
        session.conf.set(key, value)
    return session


def get_size_setting(spark: SparkSession, key: str) -> int:
    """Parse a Spark size setting such as ``10MB`` and return it in bytes."""
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", spark.conf.get(key).strip().lower()
    ).groups()
    return int(number) * 1024 ** ["", *"kmgtp"].index(unit)
