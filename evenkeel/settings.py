"""Spark session settings used for performance tuning. None of them affects results."""

from pyspark.sql import SparkSession

HOT_KEY_ROWS_CONF = "spark.evenkeel.hotKeyRows"


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count at which joins and row numbering split a hot key across tasks."""
    return int(spark.conf.get(HOT_KEY_ROWS_CONF, "20000"))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes, the limit for every broadcast."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks needed to fully utilize the cluster."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def get_salt_bucket_count(spark: SparkSession) -> int:
    """Return the number of salt buckets for a hot key.

    Buckets are hash-partitioned across tasks, so several per task are needed to balance the load.
    """
    return min(8 * get_parallelism(spark), 8192)
