"""SparkSession builders tuned for these jobs. The jobs also run in any other session."""

from pyspark.sql import SparkSession

SPARK_CONF = {
    # Split join partitions skewed by hub cities, even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile methods above this size, which wide projections would generate.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}
LOCAL_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.buffer.pageSize": "8m",
    "spark.driver.extraJavaOptions": (
        "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseParallelGC -XX:+UseTransparentHugePages"
    ),
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_cluster_session() -> SparkSession:
    """Get or create a session under ``spark-submit``, which supplies the master and resources."""
    return SparkSession.builder.appName("seatcast").config(map=SPARK_CONF).getOrCreate()


def get_local_session(cores: int, memory: str = "8g") -> SparkSession:
    """Get or create a local-mode session."""
    resource_conf = {
        "spark.driver.memory": memory,
        "spark.sql.shuffle.partitions": cores,
    }
    builder = SparkSession.builder.appName("seatcast").master(f"local[{cores}]")
    return builder.config(
        map=SPARK_CONF | LOCAL_SPARK_CONF | resource_conf
    ).getOrCreate()
