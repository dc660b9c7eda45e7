import pytest
from pyspark.sql.functions import spark_partition_id

from spokehouse.llm.skew import HotKeys
from tests.builders import values


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_join_distributes_hot_and_null_keys_and_matches_plain_join(
    spark, set_conf, how
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    set_conf("spark.sql.adaptive.enabled", "false")
    set_conf("spark.sql.shuffle.partitions", 20)
    left_df = spark.range(9000).selectExpr(
        "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id % 500 END AS key", "id"
    )
    key_counts = left_df.groupBy("key").count()
    right_df = key_counts.filter("key != 7")

    joined_df = HotKeys(key_counts, "key", "count").join(left_df, right_df, "key", how)

    assert joined_df.columns == ["key", "id", "count"]
    assert values(joined_df, "id", "key", "count") == values(
        left_df.join(right_df, "key", how), "id", "key", "count"
    )
    assert max(values(joined_df.groupBy(spark_partition_id()).count(), "count")) < 1000


def test_skew_join_handles_empty_input(spark):
    df = spark.range(0)
    key_counts = df.groupBy("id").count()
    assert HotKeys(key_counts, "id", "count").join(df, key_counts, "id").collect() == []
