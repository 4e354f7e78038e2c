from pyspark.sql.functions import col, count, spark_partition_id, when

from ratewright.llm.frames import join_group_columns
from ratewright.sources.workspace import materialize
from tests.support import session_settings

NO_AQE_OR_BROADCAST_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "20",
}


def test_join_distributes_hot_and_null_keys_without_dropping_rows(spark):
    key = when(col("id") % 3 == 0, -1).when(col("id") % 3 == 1, col("id") % 997)
    df = spark.range(30_000).withColumn("key", key)
    group_counts = materialize(df.groupBy("key").count())

    with session_settings(spark, NO_AQE_OR_BROADCAST_CONF):
        joined = join_group_columns(df, group_counts, "key", "count", spread="id")
        partition_counts = (
            joined.groupBy(spark_partition_id()).agg(count("count")).collect()
        )

    sizes = [n for _, n in partition_counts]
    assert sum(sizes) == 30_000
    assert max(sizes) < 30_000 / 7
