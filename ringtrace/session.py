"""A Spark session with defaults tuned for iterative graph jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

_SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Many stages generate the same code; omitting the stage id from class names lets Spark compile it once.
    "spark.sql.codegen.useIdInClassName": "false",
    # Ids compress well and are expensive to process, so a few megabytes of input justify a separate task.
    "spark.sql.files.openCostInBytes": "1m",
}
_CLUSTER_DEFAULTS = {
    # Streams that accept arbitrarily late events keep one state row per link, which outgrows the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(
    app_name: str = "ringtrace", settings: dict[str, str] | None = None
) -> SparkSession:
    """Create the session. ``settings`` and any ``spark-submit`` configuration override the SQL defaults."""
    # Recording the Python call site of every column expression costs more than building the expression.
    startup_conf = {
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        **(settings or {}),
    }
    spark = (
        SparkSession.builder.appName(app_name).config(map=startup_conf).getOrCreate()
    )
    spark_conf = spark.sparkContext.getConf()
    is_local = spark.sparkContext.master.startswith("local")
    local_defaults = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    for key, value in (
        _SQL_DEFAULTS | (local_defaults if is_local else _CLUSTER_DEFAULTS)
    ).items():
        if not spark_conf.contains(key):
            spark.conf.set(key, value)
    return spark
