"""Session settings the jobs are written for.

On a cluster, pass an existing session; these defaults only fill in settings
that are not set already. ANSI mode makes a bad cast fail instead of silently
producing NULL, which the CSV load and the checks rely on.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Streaming state (for example every key a deduplicating stream has written)
    # lives in RocksDB on local disk, not on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def get_session(master: str | None = None, app_name: str = "ferry", **conf) -> SparkSession:
    """Create or reuse a session, applying ``DEFAULTS`` where nothing is set."""
    running = SparkSession.getActiveSession()
    if running is not None:
        held = running.conf.getAll
        for k, v in {**{k: v for k, v in DEFAULTS.items() if k not in held}, **conf}.items():
            if running.conf.isModifiable(k):
                running.conf.set(k, v)
        return running
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULTS, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()
