"""Text model clients. Each takes a DataFrame of prompts and returns it with the replies added as columns."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators import merges
from ledgerloom.operators.identifiers import assign_ids
from ledgerloom.operators.replies import (
    SUBJECT_KEYS,
    get_latest_replies,
    filter_usable_replies,
)
from ledgerloom.operators.scope import Scope
from ledgerloom.session import materialize
from ledgerloom.sources.journal import Journal
from ledgerloom.sources.services import Service
from ledgerloom.sources.warehouse import Warehouse
from ledgerloom.tables import MODEL_REPLIES


class TextModel(Protocol):
    def answer(self, prompts: DataFrame, kind: str) -> DataFrame:
        """Add ``body`` and ``error`` to ``prompts``, which must have ``prompt`` and the subject keys for ``kind``.

        ``body`` is null when there is no reply. A failed call never raises, so other rows are unaffected.
        """


@dataclass(frozen=True)
class RecordedModel:
    """A model that replays a table of recorded replies, such as the output of a batch API run on exported prompts.

    Each prompt is matched to the latest reply with the same kind and subject key.
    """

    replies: DataFrame

    def answer(self, prompts: DataFrame, kind: str) -> DataFrame:
        join_keys = SUBJECT_KEYS[kind]
        return prompts.join(
            get_latest_replies(self.replies.where(F.col("kind") == kind), join_keys),
            join_keys,
            "left",
        )


@dataclass(frozen=True)
class HostedModel:
    """A model that calls a live service and stores each reply once in the warehouse's ``model_replies`` table.

    Replies are journaled as they arrive and committed together at the end. Prompts that already have a usable reply
    are skipped, so a rerun pays only for new, changed or failed prompts, and a restarted run repeats only the chunks
    that were in flight.
    """

    service: Service
    warehouse: Warehouse

    def answer(self, prompts: DataFrame, kind: str) -> DataFrame:
        key_cols = [*SUBJECT_KEYS[kind], "prompt_digest"]
        prompts = materialize(
            prompts.withColumn("prompt_digest", F.sha2("prompt", 256)), "prompts"
        )
        cached_replies = filter_usable_replies(
            self.warehouse.read(MODEL_REPLIES).join(prompts, key_cols, "left_semi"),
            kind,
        )
        pending_prompts = merges.delete_rows(
            prompts.select(*key_cols, "prompt"), Scope.of(cached_replies, key_cols)
        )
        journal = Journal(self.warehouse, f"{kind}_replies")
        replies = materialize(
            self.service.ask(pending_prompts, "prompt", journal), "replies"
        )
        if not replies.isEmpty():
            with self.warehouse.transaction() as tx:
                records = assign_ids(
                    replies, "reply_id", key_cols, tx.highest(MODEL_REPLIES, "reply_id")
                ).withColumns(
                    {
                        "kind": F.lit(kind),
                        "received_at": F.lit(datetime.now(timezone.utc)),
                    }
                )
                tx.append(MODEL_REPLIES, records.to(MODEL_REPLIES.schema))
                journal.close(tx)
        stored_replies = self.warehouse.read(MODEL_REPLIES).where(
            (F.col("kind") == kind) & F.isnotnull("prompt_digest")
        )
        return prompts.join(get_latest_replies(stored_replies, key_cols), key_cols)
