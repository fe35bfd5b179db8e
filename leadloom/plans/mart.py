"""Rebuild the lead mart and its upstream layers."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from leadloom.operators import leads
from leadloom.sources.warehouse import Warehouse

STAGING_VIEW = "stg_leads"


def refresh_mart(warehouse: Warehouse, raw_leads: DataFrame, as_of: datetime) -> dict:
    """Register the staging view, rebuild `leads_enriched` from it, then rebuild `lead_mart` from the enriched leads."""
    leads.stage(raw_leads, as_of).createOrReplaceTempView(STAGING_VIEW)
    enriched = warehouse["leads_enriched"].replace(
        leads.enrich(raw_leads.sparkSession.table(STAGING_VIEW))
    )
    warehouse["lead_mart"].replace(leads.drop_inactive(enriched))
    return warehouse.report(
        "refresh_mart", warehouse.row_counts("leads_enriched", "lead_mart")
    )
