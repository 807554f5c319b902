"""SparkSession helpers. The library works with any session and never modifies the caller's session config."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings tuned for many short jobs that aggregate by vertex.
GRAPH_SETTINGS = {
    # Each task processes far more vertices than fit in the small first-level aggregation hash map.
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
    # Let jobs with the same plan structure reuse generated code.
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
}

# Without this setting, a query's shuffle files stay on executor disks until garbage collection triggers cleanup.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_APPLICATION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every column costs more than planning a small iteration.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "ranktide", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the given settings. The master and cluster sizing are left to ``spark-submit``."""
    all_settings = GRAPH_SETTINGS | _APPLICATION_SETTINGS | dict(settings or {})
    return SparkSession.builder.appName(app_name).config(map=all_settings).getOrCreate()


def clone_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Create a session in the same application, copying the config of ``spark`` and applying ``overrides``."""
    session = spark.newSession()
    inherited_settings = session.conf.getAll
    for key, value in (spark.conf.getAll | dict(overrides)).items():
        if inherited_settings.get(key) != value:
            session.conf.set(key, value)
    return session


def move_to_session(df: DataFrame, session: SparkSession) -> DataFrame:
    """Rebind ``df`` to ``session``. A join uses its left side's session, and this no-op join is optimized away."""
    if df.sparkSession is session:
        return df
    return session.range(0).select().filter("false").join(df, F.lit(False), "right")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, for stages that cost far more than their row count suggests."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_state_partitions(spark: SparkSession) -> int:
    """Return the partition count for state whose partitioning is fixed at creation.

    Uses the session's shuffle partition count, regardless of the current number of executors. Falls back to
    the default parallelism only on a local master with no explicit shuffle partition setting.
    """
    is_unset = spark.conf.get("spark.sql.shuffle.partitions", None) is None
    is_local = spark.sparkContext.master.partition("[")[0] == "local"
    return (
        spark.sparkContext.defaultParallelism
        if is_unset and is_local
        else get_shuffle_partitions(spark)
    )
