"""SparkSession configuration for the jobs. Job results do not depend on these settings."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

from trovemark.sources.tables import SPREAD_SMALL_FILES_KEY

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# Local mode with small files: use few shuffle partitions and splits small enough to use every core.
LOCAL_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.files.openCostInBytes": "128k",
    "spark.ui.showConsoleProgress": "false",
    SPREAD_SMALL_FILES_KEY: "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, ``spark-submit`` provides it."""
    conf = dict(SETTINGS)
    if master:
        conf["spark.master"] = master
        if master.startswith("local"):
            conf.update(LOCAL_SETTINGS)
    conf.update(settings or {})
    return SparkSession.builder.appName("trovemark").config(map=conf).getOrCreate()
