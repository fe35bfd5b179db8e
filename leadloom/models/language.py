"""Language model inference as DataFrame transformations, with every call logged.

Spark may evaluate a plan more than once, and model calls are both costly and non-deterministic.
Replies are therefore persisted to a call log first, and downstream steps read only from that log.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import Protocol, runtime_checkable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.functions.text import fill_null, strip
from leadloom.models.services import CallLog, Service
from leadloom.operators.relational import latest_per_key, prefilter, skew_join
from leadloom.session import materialize
from leadloom.sources.tables import Table

NO_REPLY = "no reply"


@runtime_checkable
class Model(Protocol):
    """Interface for models that return replies for a DataFrame of prompts."""

    def ask(
        self, prompts: DataFrame, call_table: Table, retry_failed: bool = False
    ) -> DataFrame:
        """Replace each row's `prompt` with its `reply` and `error`, and log the call in `call_table`.

        A logged call is not repeated unless it failed and `retry_failed` is set.
        """


class LanguageModel(Service):
    """A service that generates a reply for each prompt. Calls are deduplicated by model name and prompt."""

    def ask(
        self, prompts: DataFrame, call_table: Table, retry_failed: bool = False
    ) -> DataFrame:
        """Send the prompts not yet logged in `call_table` and return every row with its reply or error."""
        service = replace(self, retry_failed=self.retry_failed or retry_failed)

        def record_calls(keyed_prompts: DataFrame) -> None:
            service.call(
                keyed_prompts.select("call_id", "model", "prompt"),
                "prompt",
                CallLog(call_table),
            )

        return _get_or_request_replies(prompts, self.name, call_table, record_calls)


@dataclass(frozen=True)
class RecordedReplies:
    """Precomputed replies from an external source, such as a batch inference service.

    `log` has `reply_id`, `lead_id`, `raw_text`, `error` and `replied_at`. The latest row per lead is used.
    """

    log: DataFrame
    name: str = "recorded"

    def by_lead(self) -> DataFrame:
        """Return each lead's latest `reply` or `error`, with its `reply_id` and `replied_at`."""
        latest = latest_per_key(
            self._log_by_text_id(), ["lead_id"], ["replied_at", "reply_id"]
        )
        return latest.select(
            "lead_id",
            "reply_id",
            "replied_at",
            strip("raw_text").alias("reply"),
            "error",
        )

    def attach(self, leads: DataFrame) -> DataFrame:
        """Left join each lead's latest `reply` and `error`. Both are null for unmatched leads."""
        # Force a sort-merge join: replies are far larger than their compressed files suggest, so broadcasting is unsafe.
        return skew_join(
            leads,
            self.by_lead().select("lead_id", "reply", "error").hint("merge"),
            "lead_id",
        )

    def ask(
        self, prompts: DataFrame, call_table: Table, retry_failed: bool = False
    ) -> DataFrame:
        """Upsert pending prompts into `call_table` with their lead's recorded reply, then read the replies from it."""

        def record_calls(keyed_prompts: DataFrame) -> None:
            pending = CallLog(call_table).pending(
                keyed_prompts.select("call_id", "model", "prompt", "lead_id"),
                retry_failed,
            )
            error = F.when(F.col("reply").isNull(), fill_null("error", NO_REPLY))
            filtered_replies = replace(
                self, log=prefilter(self._log_by_text_id(), keyed_prompts, "lead_id")
            )
            call_table.upsert(
                filtered_replies.attach(pending).withColumn("error", error)
            )

        return _get_or_request_replies(prompts, self.name, call_table, record_calls)

    def _log_by_text_id(self) -> DataFrame:
        return self.log.withColumn("lead_id", F.col("lead_id").cast("string"))


def _get_or_request_replies(
    prompts: DataFrame,
    model_name: str,
    call_table: Table,
    record_calls: Callable[[DataFrame], None],
) -> DataFrame:
    call_id = F.sha2(F.concat_ws("\n", F.lit(model_name), "prompt"), 256)
    keyed_prompts = materialize(
        prompts.withColumns({"call_id": call_id, "model": F.lit(model_name)}), "prompts"
    )
    has_history = call_table.exists()
    record_calls(keyed_prompts)
    # Filter the log to the requested keys before the shuffle, so small runs stay cheap as the log grows.
    logged_calls = (
        call_table.read_keys_of(keyed_prompts) if has_history else call_table.read()
    )
    replies = logged_calls.select("call_id", "reply", "error").hint("merge")
    return skew_join(keyed_prompts.drop("model", "prompt"), replies, "call_id").drop(
        "call_id"
    )
