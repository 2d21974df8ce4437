"""Sources to fetch reports from: either a live ``Service`` or a replay of recorded deliveries."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.payloads import outline
from ledgerloom.operators.ranking import rank_within_groups
from ledgerloom.sources.journal import Journal


class ReportSource(Protocol):
    def ask(self, requests: DataFrame, input_col: str, journal: Journal) -> DataFrame:
        """Fetch a report per request, replacing the company id column ``input_col`` with a ``body`` or an ``error``.

        Sources with expensive calls persist their responses in ``journal``, which survives restarts.
        """


@dataclass(frozen=True)
class RecordedSource:
    """A source that replays each company's latest API delivery, or returns an error unless it is one JSON object."""

    deliveries: DataFrame

    def ask(self, requests: DataFrame, input_col: str, journal: Journal) -> DataFrame:
        newest_first = [F.desc("received_at"), F.desc("delivery_id")]
        latest = rank_within_groups(
            self.deliveries.where("channel = 'api'"),
            "recency",
            ["company_id"],
            newest_first,
            limit=1,
        )
        valid_deliveries = latest.withColumn("outline", outline("body")).where(
            "outline.is_valid"
        )
        responses = requests.join(
            valid_deliveries.select(F.col("company_id").alias(input_col), "body").hint(
                "merge"
            ),
            input_col,
            "left",
        )
        return responses.withColumn(
            "error", F.when(F.isnull("body"), "The source has no usable report")
        ).drop(input_col)
