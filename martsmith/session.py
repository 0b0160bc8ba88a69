"""SparkSession setup for the CLI. Library functions use the caller's session."""

from pyspark.sql import SparkSession

# UTC maps zoned timestamps to the same date wherever a job runs. ANSI mode makes invalid date
# strings fail instead of becoming null. Adaptive execution splits skewed join partitions.
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}
STARTUP_SETTINGS = {
    # Above 2000 partitions, a shuffle reports only average block sizes, which would hide skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Capturing the Python call site of every column takes longer than query planning.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A refresh or micro-batch has more distinct stages than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Scheduled jobs do not need the Spark UI; enable the event log to debug a run.
    "spark.ui.enabled": "false",
}


def build_session(app_name: str) -> SparkSession:
    """Get or create a session. Settings passed to ``spark-submit`` override ``SQL_DEFAULTS``."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map=STARTUP_SETTINGS)
        .getOrCreate()
    )
    submit_conf = spark.sparkContext.getConf()
    for name, value in SQL_DEFAULTS.items():
        if not submit_conf.contains(name):
            spark.conf.set(name, value)
    return spark
