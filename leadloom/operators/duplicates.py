"""Detect duplicate leads by transitively matching on email address and phone number."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.functions.text import lower_trim, fill_null
from leadloom.operators.components import connect
from leadloom.operators.leads import filter_with_id, lead_id
from leadloom.operators.relational import skew_join

MIN_PHONE_DIGITS = 7


def extract_contact_keys(raw_leads: DataFrame) -> DataFrame:
    """Return the normalised emails and phone numbers for each `id`, one `contact` per row."""
    email, digits = F.col("email"), F.col("digits")
    contact_keys = F.array(
        F.when(email.contains("@"), email),
        F.when(F.length(digits) >= MIN_PHONE_DIGITS, digits),
    )
    return (
        filter_with_id(raw_leads)
        .select(
            "id",
            lower_trim("email").alias("email"),
            F.regexp_replace("phone", "[^0-9]+", "").alias("digits"),
        )
        .select("id", F.explode(contact_keys).alias("contact"))
        .filter(F.col("contact").isNotNull())
    )


def find_duplicate_groups(raw_leads: DataFrame) -> DataFrame:
    """Return each `lead_id` with its `group_id` (the minimum id in its connected component) and `group_size`."""
    contact_keys = extract_contact_keys(raw_leads)
    # Connect leads to the minimum id for each key rather than pairwise. This keeps the edge count linear
    # even for a placeholder address shared by a third of all leads.
    id_ranges = contact_keys.groupBy("contact").agg(
        F.min("id").alias("low"), F.max("id").alias("high")
    )
    shared_keys = id_ranges.filter(F.col("low") < F.col("high")).drop("high")
    edges = skew_join(contact_keys, shared_keys, "contact", "inner").select(
        F.col("id").alias("high"), "low"
    )
    components = connect(edges.filter(F.col("high") != F.col("low"))).toDF("id", "root")

    group_sizes = components.groupBy("root").agg((F.count("*") + 1).alias("size"))
    leads = (
        filter_with_id(raw_leads).select("id").distinct().join(components, "id", "left")
    )
    return skew_join(
        leads.withColumn("root", F.coalesce("root", "id")), group_sizes, "root"
    ).select(
        lead_id(),
        F.col("root").cast("string").alias("group_id"),
        fill_null("size", 1).alias("group_size"),
    )
