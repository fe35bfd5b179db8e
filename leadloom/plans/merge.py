"""Incrementally maintain a deduplicated lead table and its mart from landed exports.

A merge is idempotent, and reads and writes only the leads present in its exports.
"""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.functions.text import fill_null
from leadloom.operators import lead_updates, leads
from leadloom.operators.relational import latest_per_key
from leadloom.session import cached, measured, run_concurrently
from leadloom.sources import lead_files
from leadloom.sources.warehouse import Warehouse


def initialize_lead_table(
    warehouse: Warehouse, raw_leads: DataFrame, as_of: datetime
) -> dict:
    """Overwrite `current_leads` with the latest record per id from a full export, and rebuild `current_mart`."""
    current_leads = warehouse["current_leads"].replace(
        latest_per_key(leads.filter_with_id(raw_leads), ["id"], ["row_no"])
    )
    warehouse["current_mart"].replace(
        _build_mart_rows(current_leads, as_of).filter(~F.col("dead"))
    )
    return warehouse.report(
        "start_lead_table", warehouse.row_counts("current_leads", "current_mart")
    )


def merge_updates(warehouse: Warehouse, folder: str, as_of: datetime) -> dict:
    """Upsert leads from the CSV exports in `folder` into `current_leads`, and update `current_mart`.

    The latest record per lead is used. Inactive leads are removed from the mart and reactivated ones restored.
    Each change is logged in `lead_changes` at `as_of`. Malformed records and those without an id are quarantined
    in `rejected_lead_updates` until the next merge. The report counts updates by change type.
    """
    leads_table = warehouse["current_leads"]
    count_exprs = {
        change: F.count_if(F.col("change") == change) for change in lead_updates.CHANGES
    }
    with cached(
        lead_files.read_csv_records(warehouse.spark, folder, require_id=True)
    ) as records:
        updates = lead_updates.get_latest_updates(lead_files.select_accepted(records))
        with measured(
            lead_updates.apply_updates(leads_table.read_keys_of(updates), updates),
            **count_exprs,
        ) as (merged, metrics):
            changes = merged.select(
                "*", leads.lead_id(), F.lit(as_of).alias("merged_at")
            )
            steps = {
                "changes": partial(warehouse["lead_changes"].upsert, changes),
                "mart": partial(
                    warehouse["current_mart"].upsert,
                    _build_mart_rows(merged.filter("differs"), as_of),
                ),
                "quarantine": partial(
                    warehouse["rejected_lead_updates"].replace,
                    lead_files.select_rejected(records),
                ),
            }
            rejected = run_concurrently(warehouse.spark, steps)["quarantine"]
            # Upsert the leads last so that a retry after a partial failure detects the same changes.
            leads_table.upsert(merged.filter("differs"))
    return warehouse.report("merge_updates", metrics | {"rejected": rejected.count()})


def read_merge_results(warehouse: Warehouse, as_of: datetime) -> DataFrame:
    """Return every lead with its change from the merge at `as_of`, plus engagement and temperature if in the mart."""
    changes = warehouse["lead_changes"].read(
        lambda df: df.filter(F.col("merged_at") == F.lit(as_of))
    )
    current_leads = (
        warehouse["current_leads"].read().select(leads.lead_id(), "deal_stage")
    )
    mart = warehouse["current_mart"].read().withColumn("in_mart", F.lit(True))
    return (
        current_leads.join(changes, "lead_id", "left")
        .join(mart, "lead_id", "left")
        .select(
            "lead_id",
            fill_null("change", lead_updates.UNCHANGED).alias("change"),
            F.coalesce("changed_fields", F.array()).alias("changed_fields"),
            "filename",
            "deal_stage",
            fill_null("in_mart", False).alias("in_mart"),
            "engagement_score",
            "lead_temperature",
        )
    )


def _build_mart_rows(current_leads: DataFrame, as_of: datetime) -> DataFrame:
    return leads.enrich(leads.stage(current_leads, as_of)).withColumn(
        "dead", ~fill_null(leads.is_active(), False)
    )
