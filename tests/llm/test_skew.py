from pyspark.sql import functions as F

from casario.llm.skew import join_salted
from tests.support import override_spark_conf, collect_tuples


def test_salted_join_spreads_hot_key_across_partitions_without_aqe(spark):
    skewed_df = spark.range(90_000).withColumn("group", F.expr("if(id % 3 = 0, 0, id)"))
    group_sizes_df = skewed_df.groupBy("group").agg(F.count("*").alias("size"))
    shuffle_join_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "20",
    }
    with override_spark_conf(spark, shuffle_join_conf):
        joined_df = join_salted(skewed_df, group_sizes_df, ["group"], ["id"])
        partition_sizes = [
            n
            for (n,) in collect_tuples(
                joined_df.groupBy(F.spark_partition_id()).count(), "count"
            )
        ]
    assert sum(partition_sizes) == 90_000
    assert max(partition_sizes) < 9_000
