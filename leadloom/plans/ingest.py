"""Load landed files into the warehouse. Malformed input is quarantined without failing the load."""

from __future__ import annotations

from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.operators import lead_reports, leads
from leadloom.session import cached, materialize, run_concurrently
from leadloom.sources import lead_files, transcripts
from leadloom.sources.folders import read_folder
from leadloom.sources.warehouse import Warehouse


def load_lead_csvs(warehouse: Warehouse, folder: str) -> dict:
    """Overwrite `raw_leads` with the valid records from the CSV exports in `folder`, and quarantine the rest."""
    with cached(lead_files.read_csv_records(warehouse.spark, folder)) as records:
        accepted = lead_files.select_accepted(records)
        rejected = lead_files.select_rejected(records)
        counts = warehouse.replace(raw_leads=accepted, rejected_lead_records=rejected)
    return warehouse.report("load_lead_csvs", counts)


def load_lead_export(warehouse: Warehouse, export: DataFrame) -> dict:
    """Overwrite `raw_leads` with a CRM export provided as a DataFrame."""
    return warehouse.report("load_lead_export", warehouse.replace(raw_leads=export))


def load_transcripts(warehouse: Warehouse, folder: str) -> dict:
    """Overwrite `raw_transcripts` with the calls and email threads in `folder`, and quarantine malformed threads."""
    with cached(
        transcripts.parse_files(
            read_folder(warehouse.spark, folder, transcripts.FILE_PATTERN)
        )
    ) as parsed:
        accepted = transcripts.accepted(parsed)
        rejected = transcripts.rejected(parsed)
        counts = warehouse.replace(raw_transcripts=accepted, rejected_threads=rejected)
    return warehouse.report("load_transcripts", counts)


def prepare_leads(warehouse: Warehouse, as_of: datetime) -> dict:
    """Overwrite `leads_final` with the scoring input built from the raw leads."""
    prepared = leads.build_scoring_input(warehouse["raw_leads"].read(), as_of)
    return warehouse.report("prepare_leads", warehouse.replace(leads_final=prepared))


def load_warehouse(
    warehouse: Warehouse,
    lead_source: str | DataFrame,
    transcript_folder: str,
    as_of: datetime,
) -> dict:
    """Load leads (from a CSV folder or DataFrame) and transcripts concurrently, and prepare the leads for scoring.

    The report includes row counts, warehouse table names, lead statistics and a preview.
    """

    def load_leads() -> dict:
        loader = (
            load_lead_export if isinstance(lead_source, DataFrame) else load_lead_csvs
        )
        return (
            loader(warehouse, lead_source)
            | prepare_leads(warehouse, as_of)
            | _describe_leads(warehouse)
        )

    load_texts = partial(load_transcripts, warehouse, transcript_folder)
    reports = run_concurrently(
        warehouse.spark, {"leads": load_leads, "texts": load_texts}
    )
    return warehouse.report(
        "load_warehouse",
        {"tables": warehouse.table_names(), **reports["texts"], **reports["leads"]},
    )


def _describe_leads(warehouse: Warehouse) -> dict:
    raw_leads = warehouse["raw_leads"].read()
    return {
        "statistics": lead_reports.overview(raw_leads).first().asDict(),
        "preview": [
            lead.asDict() for lead in lead_reports.preview_leads(raw_leads).collect()
        ],
    }


def audit_load(warehouse: Warehouse) -> DataFrame:
    """Return row, distinct lead and rejected record counts for each loaded table, computed from the stored data."""
    raw_leads = warehouse["raw_leads"].read().select(leads.lead_id())
    accepted_and_rejected = {
        "raw_leads": (raw_leads, warehouse["rejected_lead_records"].read()),
        "raw_transcripts": (
            warehouse["raw_transcripts"].read(),
            warehouse["rejected_threads"].read(),
        ),
        "leads_final": (
            warehouse["leads_final"].read(),
            raw_leads.filter(F.col("lead_id").isNull()),
        ),
    }
    audits = (
        accepted.agg(
            F.count("*").alias("row_count"),
            F.count_distinct("lead_id").alias("lead_count"),
        ).select(
            F.lit(name).alias("table_name"),
            "*",
            rejected.agg(F.count("*")).scalar().alias("rejected"),
        )
        for name, (accepted, rejected) in accepted_and_rejected.items()
    )
    return reduce(DataFrame.unionByName, audits)


def read_lead_files(
    warehouse: Warehouse, files: DataFrame, require_id: bool = False
) -> DataFrame:
    """Parse leads from JSON files. Quarantine malformed files and, if `require_id` is set, leads without an id."""
    parsed = lead_files.parse_json_leads(files)
    records = materialize(
        lead_files.require_id(parsed) if require_id else parsed, "lead-files"
    )
    warehouse.report(
        "read_lead_files",
        warehouse.replace(rejected_lead_files=lead_files.select_rejected(records)),
    )
    return lead_files.select_accepted(records)


def read_threads(warehouse: Warehouse, folder: str) -> DataFrame:
    """Return metadata for every email thread in `folder`. Malformed threads are also quarantined with their content."""
    metadata = materialize(
        transcripts.extract_thread_metadata(
            read_folder(warehouse.spark, folder, "*.json")
        ),
        "threads",
    )
    warehouse.report(
        "read_threads",
        warehouse.replace(rejected_threads=transcripts.rejected(metadata)),
    )
    return metadata.drop("content")
