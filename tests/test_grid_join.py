"""The blocked join equals a plain join and spreads a hot key over many keys."""

from pyspark.sql import functions as F

from interaction_prep.operators.grid_join import grid_join


def test_equals_plain_join_with_hot_and_null_keys(spark):
    rows = [("hot", i) for i in range(100)] + [("a", 1), ("b", 2), ("b", 3), (None, 4), (None, 5)]
    left = spark.createDataFrame(rows, "k string, x int")
    right = left.where("k is null or k != 'a'").withColumnRenamed("x", "y")
    got = grid_join(left, right, "k", block=7)
    want = left.join(right, "k")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_hot_product_pairs_are_spread(spark, no_coalesce):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    try:
        holders = spark.range(2000).select(F.lit("hot").alias("k"), F.col("id").alias("x"))
        pairs = grid_join(holders, holders.withColumnRenamed("x", "y"), "k", block=100)
        sizes = [r["count"] for r in pairs.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert sum(sizes) == 2000 * 2000
    assert max(sizes) < 3 * sum(sizes) / 16
