"""Suggest reporting accounts for unmapped ledger lines, which would otherwise not count toward any KPI.

The model is a decision list (Yarowsky, 1994). Each line has several contexts (features), from broad ones such as its
chart account to narrow ones such as one company's postings for one vendor. Training finds the most frequent account
per context and its confidence; a line is then assigned the account of its highest-confidence context. Training is an
aggregation, scoring is a join, and the model is a table, so it can hold company-specific rules for every company.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.columns import bind_once
from ledgerloom.functions.text import counterparty, coalesce_text
from ledgerloom.operators.scope import Scope
from ledgerloom.operators.skew import join_salted, salt_bitmask, with_salt
from ledgerloom.session import materialize

GLOBAL_CONTEXT = 0
"""The context shared by all lines."""

CONFIDENCE_THRESHOLD = 0.98
"""Chart accounts that predict the reporting account with at least this confidence need no narrow rules."""


def _chart_name_key() -> Column:
    return F.xxhash64(F.lit("chart name"), coalesce_text("coa_name"))


def _chart_account_key() -> Column:
    return F.xxhash64(coalesce_text("coa_code"), coalesce_text("coa_name"))


def _broad_contexts() -> Column:
    return F.array(F.lit(GLOBAL_CONTEXT), _chart_name_key(), _chart_account_key())


def _narrow_contexts() -> Column:
    """Return context keys within a chart account: company, company by counterparty and by amount bucket, and word."""
    company_key = F.xxhash64(_chart_account_key(), "company_id")
    amount_bucket = F.floor(F.signum("amount") * F.log1p(F.abs("amount")))

    def build_contexts(words: Column) -> Column:
        company_contexts = F.array(
            company_key,
            F.xxhash64(company_key, F.lit("party"), words),
            F.xxhash64(company_key, amount_bucket),
        )
        return F.concat(
            company_contexts,
            F.transform(
                F.array_distinct(words),
                lambda word: F.xxhash64(word, _chart_account_key()),
            ),
        )

    # Tokenize into runs of three or more letters to exclude the invoice numbers that make each text unique.
    return bind_once(
        F.regexp_extract_all(coalesce_text(counterparty()), F.lit(r"\p{L}{3,}"), 0),
        build_contexts,
    )


def _build_rules(counts_df: DataFrame, contexts: Column) -> DataFrame:
    return (
        counts_df.withColumn("context", F.explode(contexts))
        .groupBy("context", "account_name")
        .agg(F.sum("lines").alias("lines"))
        .groupBy("context")
        .agg(
            F.expr(
                "min_by(account_name, struct(-lines, account_name)) AS account_name"
            ),
            F.expr("max(lines) / (sum(lines) + 1) AS confidence"),
            F.sum("lines").alias("support"),
        )
    )


def train(labeled_df: DataFrame) -> DataFrame:
    """Return the most frequent ``account_name`` per context, with a ``confidence`` smoothed to penalize low support."""
    chart_counts_df = labeled_df.groupBy("coa_code", "coa_name", "account_name").agg(
        F.count("*").alias("lines")
    )
    broad_rules_df = materialize(
        _build_rules(chart_counts_df, _broad_contexts()), "broad-account-rules"
    )
    ambiguous_scope = Scope(
        broad_rules_df.where(F.col("confidence") < CONFIDENCE_THRESHOLD).selectExpr(
            "context AS chart_account"
        )
    )
    ambiguous_df = ambiguous_scope.keep(
        labeled_df.withColumns(
            {"chart_account": _chart_account_key(), "lines": F.lit(1)}
        )
    )
    return broad_rules_df.union(_build_rules(ambiguous_df, _narrow_contexts()))


def _get_global_rule_value(rules_df: DataFrame, column: str) -> Column:
    return rules_df.where(F.col("context") == GLOBAL_CONTEXT).select(column).scalar()


def _select_rules_for_join(rules_df: DataFrame, join_key: str, alias: str) -> DataFrame:
    return rules_df.selectExpr(
        f"context AS {join_key}",
        f"struct(confidence, account_name AS candidate) AS {alias}",
    )


def _find_best_rules(profiles_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Return the ``best`` rule and ``lookup_account`` for each profile.

    Broad rules are looked up once per chart account, however many companies share it, then attached to the profiles
    with a salted join. Narrow rules are looked up only for chart accounts that have them.
    """
    chart_keys = ["chart_name", "chart_account"]
    salted_df = with_salt(profiles_df.drop("salts"), "profile")
    chart_rules_df = (
        salted_df.groupBy(*chart_keys)
        .agg(salt_bitmask())
        .join(
            _select_rules_for_join(rules_df, "chart_name", "by_name"),
            "chart_name",
            "left",
        )
        .join(
            _select_rules_for_join(rules_df, "chart_account", "by_account"),
            "chart_account",
            "left",
        )
    )
    broad_matches_df = join_salted(salted_df, chart_rules_df, chart_keys)
    ambiguous_df = broad_matches_df.where(
        F.col("by_account.confidence") < CONFIDENCE_THRESHOLD
    ).selectExpr("profile", "explode(narrow) AS context")
    narrow_matches_df = ambiguous_df.join(
        _select_rules_for_join(rules_df, "context", "rule"), "context"
    ).select("profile", "rule")
    candidates = broad_matches_df.selectExpr(
        "profile",
        "greatest(by_name, by_account) AS rule",
        "by_name.candidate AS lookup_account",
    )
    candidates = candidates.unionByName(
        narrow_matches_df, allowMissingColumns=True
    ).groupBy("profile")
    return candidates.agg(
        F.max("rule").alias("best"), F.max("lookup_account").alias("lookup_account")
    )


def suggest_accounts(lines_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Return each line's ``suggested_account`` and ``confidence`` alongside its existing ``account_name``.

    Lines with identical contexts share a profile, which is scored once. ``lookup_account`` is a baseline prediction
    from the chart account name alone. Lines with no other matching rule fall back to the global context's rule.
    """
    contexts = {
        "chart_name": _chart_name_key(),
        "chart_account": _chart_account_key(),
        "narrow": _narrow_contexts(),
    }
    features_df = with_salt(
        lines_df.withColumns(contexts).withColumn("profile", F.xxhash64("narrow")),
        "line_id",
    )
    profiles_df = materialize(
        features_df.groupBy("profile", *contexts).agg(salt_bitmask()), "line-profiles"
    )
    scored_df = _find_best_rules(profiles_df, rules_df).join(
        profiles_df.select("profile", "salts"), "profile"
    )
    predictions_df = join_salted(features_df, scored_df, ["profile"])
    return predictions_df.select(
        "line_id",
        "account_name",
        F.coalesce(
            "best.candidate", _get_global_rule_value(rules_df, "account_name")
        ).alias("suggested_account"),
        F.coalesce(
            "best.confidence", _get_global_rule_value(rules_df, "confidence")
        ).alias("confidence"),
        F.coalesce(
            "lookup_account", _get_global_rule_value(rules_df, "account_name")
        ).alias("lookup_account"),
    )


def evaluate(suggestions_df: DataFrame) -> DataFrame:
    """Return a ``model_quality`` row with the accuracy of the model and of the lookup baseline on labeled lines."""
    return suggestions_df.where("account_name != ''").selectExpr(
        "'account_suggestion' AS model",
        "'accuracy' AS measure",
        "avg(int(suggested_account = account_name)) AS score",
        "avg(int(lookup_account = account_name)) AS baseline_score",
        "count(*) AS scored_rows",
    )
