"""Customer concentration metrics and fuzzy matching of customer names, per company."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.columns import FINGERPRINT, fingerprint
from ledgerloom.functions.money import decimal_literal, ratio, total
from ledgerloom.functions.text import counterparty_label, name_form, null_if_empty
from ledgerloom.operators.components import connected_components
from ledgerloom.operators.ranking import rank_within_groups
from ledgerloom.operators.running_totals import find_crossings
from ledgerloom.operators.skew import (
    join_salted,
    prepare_for_skew_join,
    salt_bitmask,
    with_salt,
)
from ledgerloom.session import materialize

MIN_TYPO_LENGTH = 8
"""Minimum name length for fuzzy matching. Shorter names one edit apart are more likely distinct customers."""


def _customer_size_buckets(customers: DataFrame) -> list[Column]:
    """Return coarse-to-fine bucket keys, largest customers first: log-scale sales, exact sales, label hash, label."""
    return [
        -F.floor(F.ln("sales") * 1000),
        F.col("descending"),
        F.xxhash64("label") % 2**15,
        F.col("label"),
    ]


def concentration(sales: DataFrame) -> DataFrame:
    """Compute sales concentration per company and year, over customers with positive total sales.

    Returns the top-1 and top-5 shares, the minimum number of customers that account for 80% of sales, and the sum of
    squared shares (the Herfindahl-Hirschman index).
    """
    group_keys = ["company_id", "year"]
    customers = sales.groupBy(
        "company_id", F.year("month").alias("year"), counterparty_label().alias("label")
    )
    customers = materialize(
        customers.agg(total("amount").alias("sales")).where("sales > 0"),
        "customer-sales",
    )
    top_customers = (
        rank_within_groups(
            customers, "position", group_keys, [F.desc("sales"), "label"], limit=5
        )
        .groupBy(*group_keys)
        .agg(
            F.min_by("label", "position").alias("top_label"),
            F.max("sales").alias("top1"),
            total("sales").alias("top5"),
        )
    )
    measures = customers.selectExpr(
        "*", "1L AS customers", "pow(sales, 2) AS squares", "-sales AS descending"
    )
    shortfall = F.col("sales_total") * decimal_literal(0.8) - F.col("sales_before")
    crosses_threshold = (shortfall > 0) & (shortfall <= F.col("sales"))
    crossings = find_crossings(
        measures,
        group_keys,
        ["descending"],
        _customer_size_buckets,
        ["customers", "sales", "squares"],
        crosses_threshold,
    )
    return crossings.join(top_customers, group_keys).select(
        *group_keys,
        F.col("customers_total").alias("customers"),
        "sales_total",
        "top_label",
        ratio("top1", "sales_total").alias("top1_share"),
        ratio("top5", "sales_total").alias("top5_share"),
        F.expr("customers_before + 1 AS customers_for_80"),
        F.expr("squares_total / pow(sales_total, 2) AS hhi"),
    )


def _find_candidate_edit_ranges(normalized_names: DataFrame) -> DataFrame:
    """Find the halves of each normalized name in which a single edit could produce a match with another name.

    The opposite half acts as a blocking key: a half is a candidate only if that key is not unique. ``grows`` is 0 for
    a substitution and 1 for an insertion. ``first`` and ``last`` are inclusive, zero-based bounds on the edit position.
    """
    halves = (
        normalized_names.selectExpr(
            "node", "company_id", "form", "explode(array(0, 1)) AS grows"
        )
        .selectExpr(
            "*",
            "length(form) + grows AS size",
            "explode(array(true, false)) AS is_front",
        )
        .selectExpr(
            "node",
            "company_id",
            "form",
            "grows",
            "if(is_front, 0, size DIV 2) AS first",
            "if(is_front, size DIV 2, size) - 1 AS last",
            """xxhash64(
                company_id, size, is_front, if(is_front, right(form, size - size DIV 2), left(form, size DIV 2))
            ) AS other_half""",
        )
    )
    shared_halves = halves.groupBy("other_half").count().where("count > 1")
    return halves.join(prepare_for_skew_join(shared_halves), "other_half", "left_semi")


def _build_typo_edges(normalized_names: DataFrame) -> DataFrame:
    """Build graph edges connecting a company's normalized names that are within Levenshtein distance 1.

    Each name is split into a (prefix, suffix) key around each character and at each insertion point. Two names are one
    edit apart if and only if they share a key. At most 37 names can share one, and each is linked to the smallest node
    ID among them, which avoids pairwise comparison.
    """
    splits = (
        _find_candidate_edit_ranges(normalized_names)
        .selectExpr("*", "explode(sequence(first, last)) AS cut")
        .selectExpr(
            "node",
            "company_id",
            "left(form, cut) AS head",
            "substr(form, cut + 2 - grows) AS tail",
        )
    )
    min_node = F.min("node").over(Window.partitionBy(*FINGERPRINT))
    return (
        splits.select("node", *fingerprint("company_id", "head", "tail"))
        .select(min_node, "node")
        .toDF("left", "right")
    )


def cluster_customer_names(lines: DataFrame) -> DataFrame:
    """Cluster each company's customer name variants and label each cluster with its most frequent spelling.

    Names match if they are equal after normalizing case, accents and punctuation, or if the normalized names have at
    least ``MIN_TYPO_LENGTH`` characters and are one edit apart. Clusters are the connected components of the matches.
    """
    spellings = (
        lines.where("customer_name != ''")
        .groupBy("company_id", "customer_name")
        .agg(
            F.count("*").alias("uses"),
            total("amount").alias("name_amount"),
            F.min("line_id").alias("first_line"),
        )
    )
    # A name without letters or digits normalizes to an empty string, so fall back to the original name.
    normalized_name = F.coalesce(
        null_if_empty(name_form("customer_name")), "customer_name"
    )
    names = with_salt(
        materialize(spellings.withColumn("form", normalized_name), "customer-names"),
        "customer_name",
    )
    nodes = names.groupBy("company_id", "form").agg(
        F.min("first_line").alias("node"), salt_bitmask()
    )

    fuzzy_candidates = nodes.where(
        F.col("form").rlike(f"^[a-z0-9]{{{MIN_TYPO_LENGTH}}}")
    )
    cluster_assignments = nodes.join(
        connected_components(_build_typo_edges(fuzzy_candidates)), "node", "left"
    ).select(
        "company_id", "form", "salts", F.coalesce("component", "node").alias("group")
    )
    members = with_salt(
        join_salted(names, cluster_assignments, ["company_id", "form"]), "customer_name"
    )
    clusters = members.groupBy("group").agg(
        F.expr("min_by(customer_name, struct(-uses, customer_name)) AS group_name"),
        F.count("*").alias("group_size"),
        total("name_amount").alias("group_amount"),
        salt_bitmask(),
    )
    return join_salted(members, clusters, ["group"]).select(
        "company_id",
        "customer_name",
        "group_name",
        "group_size",
        "name_amount",
        "group_amount",
    )
