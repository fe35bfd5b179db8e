"""Business rules that map a 0-100 score to a label. The scales are independent of each other."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadloom.functions.numbers import label_by_threshold

MIN_SCORE, MAX_SCORE = 0, 100


class Route(NamedTuple):
    """The priority, urgency and sales rep tier assigned to a lead."""

    priority: str
    urgency: str
    rep_tier: str


# Score tiers, plus an error tier for leads whose model call failed.
HOT_SCORE = 70
TIER_THRESHOLDS = {HOT_SCORE: "Hot", 40: "Warm"}
COLD_TIER = "Cold"
TIERS = (*TIER_THRESHOLDS.values(), COLD_TIER)
ERROR_TIER = "Error"

# Routes in descending priority, and the minimum scores for the high and medium routes.
HIGH_ROUTE = Route("high", "immediate", "senior_rep")
MEDIUM_ROUTE = Route("medium", "within_48h", "mid_rep")
LOW_ROUTE = Route("low", "nurture", "sdr")
ROUTES = (HIGH_ROUTE, MEDIUM_ROUTE, LOW_ROUTE)
HIGH_ROUTE_SCORE = 80
MEDIUM_ROUTE_SCORE = 55

# CRM lifecycle stages.
STAGE_THRESHOLDS = {
    80: "SQL — Sales Qualified Lead",
    60: "MQL — Marketing Qualified Lead",
    40: "Prospect",
}
FIRST_STAGE = "Lead"

# Minimum score that triggers an alert.
ALERT_SCORE = 70


def tier_of(score: Column) -> Column:
    """Map a score to Hot, Warm or Cold. Null maps to Cold."""
    return label_by_threshold(score, TIER_THRESHOLDS, COLD_TIER)


def stage_for_score(score: Column) -> Column:
    """Map a score to its CRM lifecycle stage."""
    return label_by_threshold(score, STAGE_THRESHOLDS, FIRST_STAGE)


def route_for_score(
    score: Column, promoted: Column | bool = False
) -> dict[str, Column]:
    """Map a score to priority, urgency and rep tier columns. Promoted leads always get the high route."""
    is_high = (score >= HIGH_ROUTE_SCORE) | promoted
    is_medium = score >= MEDIUM_ROUTE_SCORE
    return {
        field: F.when(is_high, high_value)
        .when(is_medium, medium_value)
        .otherwise(low_value)
        for field, high_value, medium_value, low_value in zip(Route._fields, *ROUTES)
    }
