"""Unsupervised anomaly scoring of postings within each company.

Postings are modelled as a chain of conditional distributions: the account, the counterparty given the account, and
the part of the month and the amount given the counterparty. A line's score is the sum of these four surprisals, in
nats. Statistics for counterparties with few lines are smoothed toward their account's, and leave-one-out estimates
keep an outlier from masking itself. The model consists only of counts and sums, so it is fitted by aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.text import counterparty, coalesce_text
from ledgerloom.operators.skew import (
    join_salted,
    prepare_for_skew_join,
    salt_bitmask,
    with_salt,
)
from ledgerloom.session import materialize

MONTH_PARTS = 4
PRIOR_LINES = 3
"""Weight of the account-level prior, as an equivalent number of counterparty lines."""

MIN_VARIANCE = 0.01
"""Variance floor for log amounts. Prevents extreme scores for small changes to fixed amounts, like a 10% rent rise."""

FACTORS = ("account", "counterparty", "date", "amount")

_SUM_COLUMNS = [
    "lines",
    "sum",
    "squares",
    *(f"part{index}" for index in range(MONTH_PARTS)),
]


def _extract_features(lines: DataFrame) -> DataFrame:
    account_hash = F.xxhash64("account_code", "account_name")
    return lines.select(
        "line_id",
        "company_id",
        "tx_date",
        "amount",
        account_hash.alias("account"),
        # Strip digits so that invoice numbers don't make every line a new counterparty.
        F.xxhash64(F.regexp_replace(coalesce_text(counterparty()), r"\d+", "")).alias(
            "party"
        ),
        F.expr(f"int((day(tx_date) - 1) * {MONTH_PARTS} DIV 31) AS part"),
        F.expr("signum(amount) * log1p(abs(amount)) AS size"),
    )


def _aggregate_posting_stats(features: DataFrame) -> DataFrame:
    """Return one row per company, account and counterparty, with aggregates at all three levels."""
    party_stats = features.groupBy("company_id", "account", "party").agg(
        F.count("*").alias("lines"),
        F.sum("size").alias("sum"),
        F.expr("sum(size * size) AS squares"),
        *(
            F.expr(f"count_if(part = {index}) AS part{index}")
            for index in range(MONTH_PARTS)
        ),
        salt_bitmask(),
    )
    party_stats = materialize(party_stats, "counterparty-habits")
    account_stats = party_stats.groupBy("company_id", "account").agg(
        *(F.sum(name).alias(f"account_{name}") for name in _SUM_COLUMNS),
        F.count("*").alias("account_parties"),
    )
    account_stats = materialize(account_stats, "account-habits")
    company_stats = account_stats.groupBy("company_id").agg(
        F.sum("account_lines").alias("company_lines")
    )
    return party_stats.join(
        account_stats.join(prepare_for_skew_join(company_stats), "company_id"),
        ["company_id", "account"],
    )


def _compute_surprisals(df: DataFrame) -> DataFrame:
    def other_lines_in_part_sql(prefix: str) -> str:
        return f"array({', '.join(f'{prefix}part{index}' for index in range(MONTH_PARTS))})[part] - 1"

    leave_one_out = df.selectExpr(
        "*",
        "lines - 1 AS own",
        f"({other_lines_in_part_sql('account_')} + 1) / (account_lines - 1 + {MONTH_PARTS}) AS account_timing",
        "coalesce(try_divide(account_sum - size, account_lines - 1), size) AS account_mean",
        "coalesce(try_divide(account_squares - size * size, account_lines - 1), size * size) AS account_square",
    )
    smoothed = leave_one_out.selectExpr(
        "*",
        f"({other_lines_in_part_sql('')} + {PRIOR_LINES} * account_timing) / (own + {PRIOR_LINES}) AS timing",
        f"(sum - size + {PRIOR_LINES} * account_mean) / (own + {PRIOR_LINES}) AS mean",
        f"(squares - size * size + {PRIOR_LINES} * account_square) / (own + {PRIOR_LINES}) AS square",
    )
    variance_sql = (
        f"greatest(square - mean * mean, 0) + {MIN_VARIANCE} + 1 / account_lines"
    )
    return smoothed.selectExpr(
        "line_id",
        "company_id",
        "tx_date",
        "amount",
        "ln(company_lines / account_lines) AS account_surprise",
        # Relative to the account's average counterparty, so new ones aren't penalized where every customer is new.
        "greatest(ln(account_lines / account_parties / lines), 0d) AS counterparty_surprise",
        "-ln(timing) AS date_surprise",
        # Student's t with four degrees of freedom, since amounts have heavy tails.
        f"2.5 * log1p(pow(size - mean, 2) / (4 * ({variance_sql}))) AS amount_surprise",
    )


def score_postings(lines: DataFrame) -> DataFrame:
    """Return each line's four surprisals, their sum as ``score``, and the largest contributor as ``main_factor``."""
    features = with_salt(_extract_features(lines), "line_id")
    surprisals = _compute_surprisals(
        join_salted(
            features,
            _aggregate_posting_stats(features),
            ["company_id", "account", "party"],
        )
    )
    factor_structs_sql = ", ".join(
        f"struct({factor}_surprise AS surprise, '{factor}' AS factor)"
        for factor in FACTORS
    )
    return surprisals.selectExpr(
        "*",
        " + ".join(f"{factor}_surprise" for factor in FACTORS) + " AS score",
        f"greatest({factor_structs_sql}).factor AS main_factor",
    )
