"""Audits of campaign definitions: malformed choice prompts, photo prompts and self-named definitions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campuspulse.functions.xml import definition_facts, fact


def classify_definitions(campaigns: DataFrame) -> DataFrame:
    """Per campaign: status 'unparseable', 'malformed' or 'ok' and n_bad (NULL when unparseable)."""
    checked = campaigns.select(F.col("id").alias("campaign_id"), "urn", "xml").withColumn("_facts", definition_facts("xml"))
    n_bad = F.col("_facts.bad_choices")
    return checked.select(
        "campaign_id",
        "urn",
        F.when(~F.col("_facts.well_formed"), F.lit("unparseable"))
        .when(n_bad > 0, F.lit("malformed"))
        .otherwise(F.lit("ok"))
        .alias("status"),
        n_bad.cast("int").alias("n_bad"),
        "xml",
    )


def malformed_campaigns(campaigns: DataFrame) -> DataFrame:
    """Campaigns with at least one choice prompt without options; unparseable definitions are left out."""
    return (
        classify_definitions(campaigns)
        .filter(F.col("status") == "malformed")
        .select("campaign_id", "urn", "n_bad")
    )


def photo_campaigns(campaigns: DataFrame) -> DataFrame:
    """Per campaign: whether its definition has a photo prompt (NULL when not well-formed)."""
    return campaigns.select(
        F.col("id").alias("campaign_id"),
        fact("has_photo").alias("has_photo"),
    )


def definition_conflicts(definitions: DataFrame) -> DataFrame:
    """Per definition (name, xml): whether it names its own campaign or URN (NULL when not well-formed)."""
    return definitions.select(
        "name", fact("own_identity").alias("conflict")
    )
