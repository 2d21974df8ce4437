from pyspark.sql import functions as F

from ledgerloom.llm.frames import Lookup, sample_texts
from tests.llm.support import make_corpus_df, get_executed_plan, prose


def test_small_lookup_uses_broadcast_join(spark):
    joined_df = Lookup(spark.range(5).toDF("key")).attach(
        spark.range(100), F.col("id"), "found", F.col("id")
    )
    assert (
        "BroadcastHashJoin" in get_executed_plan(joined_df)
        and joined_df.where("found IS NOT NULL").count() == 5
    )


def test_shuffle_join_spreads_skewed_key_across_partitions(spark, without_broadcasts):
    skewed_df = spark.range(30_000).withColumn(
        "wanted", F.expr("if(id % 2 = 0, 7, id)")
    )
    joined_df = Lookup(spark.range(1000).toDF("key")).attach(
        skewed_df, F.col("wanted"), "found", F.col("id")
    )
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        partition_sizes = [
            row["count"]
            for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 10_000
    assert joined_df.where("found.key = wanted").count() == 15_500


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    docs_df = make_corpus_df(
        spark, [prose(seed) for seed in range(200)] + ["y" * 9000]
    ).select("text")
    sample = sample_texts(docs_df, 40, 5000)
    assert sample == sample_texts(docs_df.repartition(3), 40, 5000)
    assert 4500 < sum(len(row.text) for row in sample) <= 5000


def test_small_lookup_uses_shuffle_join_when_broadcast_is_disallowed(spark):
    lookup = Lookup(
        spark.range(1000).selectExpr("id AS key", "repeat('x', 1000) AS note"),
        may_broadcast=False,
    )
    joined_df = lookup.attach(spark.range(2000), F.col("id"), "found", F.col("id"))
    assert sum(row.found is not None for row in joined_df.collect()) == 1000
    assert "Broadcast" not in get_executed_plan(joined_df)
