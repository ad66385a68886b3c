"""Session settings that limit the work per task. They affect query plans but never an exact result."""

from pyspark.sql import SparkSession

TASK_ROWS_KEY = "spark.assaylake.taskRows"
BROADCAST_BYTES_KEY = "spark.assaylake.broadcastBytes"

_KEYS_PER_PARTITION = 10


def get_max_task_rows(spark: SparkSession) -> int:
    """Return the row count above which a key is treated as skewed and split across tasks."""
    return int(spark.conf.get(TASK_ROWS_KEY, "100000"))


def get_rows_per_partition(spark: SparkSession) -> int:
    """Return the target number of rows per partition for in-memory sorts and aggregations."""
    return _KEYS_PER_PARTITION * get_max_task_rows(spark)


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum uncompressed size, in bytes, of a table or model to broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES_KEY, str(64 * 1024 * 1024)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
