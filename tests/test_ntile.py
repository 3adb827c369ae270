import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from recoup.functions.ntile import ntile


@pytest.mark.parametrize("k", [1, 5, 6, 7])
@pytest.mark.parametrize("n", [0, 1, 4, 5, 7, 503])
def test_distributed_ntile_equals_window(spark, n, k):
    rng = random.Random(n * 31 + k)
    rows = [(f"id{i:05d}", rng.choice([None, 1, 2, 2, 3]), rng.choice([None, "a", "b"])) for i in range(n)]
    df = spark.createDataFrame(rows, "id string, v int, g string").repartition(7)
    order = [F.col("v").asc_nulls_last(), F.col("id").asc_nulls_last()]
    got = ntile(df, k, order, "b").select("id", "b").collect()
    want = df.select("id", F.ntile(k).over(Window.orderBy(*order))).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, want))
    got = ntile(df, k, order, "b", partition_by=["g"]).select("id", "b").collect()
    want = df.select("id", F.ntile(k).over(Window.partitionBy("g").orderBy(*order))).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, want))


def test_spare_rows_go_to_first_buckets(spark):
    df = spark.createDataFrame([(i,) for i in range(7)], "v int")
    got = [r["b"] for r in ntile(df, 5, [F.col("v")], "b").orderBy("v").collect()]
    assert got == [1, 1, 2, 2, 3, 4, 5]


def test_hot_group_is_split_over_tasks(spark):
    # One group holds most rows; the distributed ranking must not depend on one task.
    rows = [("hot" if i % 10 else f"g{i}", i) for i in range(2000)]
    df = spark.createDataFrame(rows, "g string, v int").repartition(8)
    out = ntile(df, 5, [F.col("v")], "b", partition_by=["g"])
    hot = out.where("g = 'hot'").groupBy("b").count().orderBy("b").collect()
    assert [r["count"] for r in hot] == [360] * 5
