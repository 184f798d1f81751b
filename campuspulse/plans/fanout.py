"""Fan-out of campaign definitions to many classes, refusing definitions that carry their own identity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campuspulse.functions.xml import definition_facts
from campuspulse.operators.provisioning import campaigns_from_classes
from campuspulse.plans.output import write_table


def campaign_fanout(
    spark: SparkSession,
    classes: DataFrame,
    definitions: DataFrame,
    regex: str,
    out: str,
    fan_out_ids: Sequence[int] | None = None,
) -> DataFrame:
    """Check every (definition_id, name, xml) first: one naming its own campaign or URN, or not well-formed, is
    refused and written to ``<out>/refused``. The others (restricted to ``fan_out_ids`` when given) become one
    campaign per matching class, written with their class links. Returns (definition_id, class_id, campaign_urn,
    campaign_name) of the created campaigns."""
    facts = definitions.withColumn("_facts", definition_facts("xml"))
    checked = facts.select("*", F.col("_facts.well_formed").alias("_wf"), F.col("_facts.own_identity").alias("_own")).drop(
        "_facts"
    )
    checked = write_table(checked, f"{out}/checked")
    refused = checked.filter(~F.coalesce(F.col("_wf"), F.lit(False)) | F.col("_own"))
    refused.select("definition_id", "name", F.when(F.col("_wf"), "own identity").otherwise("not well-formed").alias("reason")).write.mode(
        "errorifexists"
    ).parquet(f"{out}/refused")
    accepted = checked.filter(F.col("_wf") & ~F.col("_own"))
    if fan_out_ids is not None:
        accepted = accepted.filter(F.col("definition_id").isin(list(fan_out_ids)))
    created = campaigns_from_classes(classes, accepted.select("definition_id", "name"), regex).filter(
        F.col("status") == "ok"
    )
    campaigns = write_table(created, f"{out}/campaigns")
    campaigns.select("campaign_urn", "class_id").write.mode("errorifexists").parquet(f"{out}/campaign_class")
    return campaigns.select("definition_id", "class_id", "campaign_urn", "campaign_name")
