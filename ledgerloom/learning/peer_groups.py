"""Cluster companies into peer groups by expense mix, regardless of their stated business model."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.money import ratio, total
from ledgerloom.operators.ranking import rank_within_groups
from ledgerloom.session import materialize

COMPANIES_PER_TASK = 200_000
SEED = 20


def compute_expense_mixes(kpis: DataFrame, expense_metrics: list[str]) -> DataFrame:
    """Compute ``expense_total`` and ``mix`` (each expense metric's share of it) for every company with expenses."""
    abs_value = F.abs("value")
    metric_totals = [
        F.zeroifnull(F.sum(F.when(F.col("metric_name") == name, abs_value)))
        for name in expense_metrics
    ]
    mix = F.array(
        *(ratio(metric_total, F.sum(abs_value)) for metric_total in metric_totals)
    ).cast("array<double>")
    return (
        kpis.where(F.col("metric_name").isin(expense_metrics))
        .groupBy("company_id")
        .agg(total(abs_value).alias("expense_total"), mix.alias("mix"))
        .where("expense_total > 0")
    )


def cluster_peer_groups(
    mixes: DataFrame, num_groups: int = 6
) -> tuple[DataFrame, DataFrame]:
    """Cluster expense mixes with k-means. Return the company assignments and the groups with their ``mean_mix``.

    Each company gets its ``peer_group`` (numbered from 0 by descending size), that group's ``group_size``, and its
    Euclidean ``distance`` from the group's centroid.
    """
    mixes = materialize(mixes, "expense-mixes")
    num_companies, num_distinct, num_features = mixes.selectExpr(
        "count(*)", "count(DISTINCT mix)", "max(size(mix))"
    ).first()
    num_groups = min(num_groups, num_distinct)
    if num_groups > 1:
        # Initial centroids are sampled per partition, so partition and sort deterministically. One initialization step
        # per group finds enough distinct centroids even when most companies have similar mixes.
        partitioned = mixes.repartition(
            num_companies // COMPANIES_PER_TASK + 1, "company_id"
        )
        points = partitioned.sortWithinPartitions("company_id").withColumn(
            "features", array_to_vector("mix")
        )
        model = KMeans(
            k=num_groups, initSteps=num_groups, seed=SEED, predictionCol="cluster"
        ).fit(points)
        clustered = model.transform(points).drop("features")
    else:
        clustered = mixes.withColumn("cluster", F.lit(0))

    mean_mix = F.array(
        *(F.avg(F.col("mix")[index]) for index in range(num_features or 0))
    ).cast("array<double>")
    clusters = clustered.groupBy("cluster").agg(
        F.count("*").alias("group_size"),
        F.min("company_id").alias("first_member"),
        mean_mix.alias("mean_mix"),
    )
    peer_groups = rank_within_groups(
        clusters, "position", [], [F.desc("group_size"), "first_member"]
    )
    peer_groups = materialize(
        peer_groups.withColumn("peer_group", F.col("position") - 1), "peer-groups"
    )
    distance_sql = "sqrt(aggregate(zip_with(mix, mean_mix, (own, mean) -> pow(own - mean, 2)), 0d, (sum, x) -> sum + x))"
    members = clustered.join(F.broadcast(peer_groups), "cluster").selectExpr(
        "company_id",
        "expense_total",
        "peer_group",
        f"{distance_sql} AS distance",
        "group_size",
    )
    return members, peer_groups.select("peer_group", "group_size", "mean_mix")
