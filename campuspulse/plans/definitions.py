"""Definition audits over the campaign table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campuspulse.operators import definitions as defs
from campuspulse.plans.output import write_table
from campuspulse.session import work_folder
from campuspulse.sources.tables import Tables


def malformed_campaigns_job(spark: SparkSession, root: str) -> DataFrame:
    """Campaigns with option-less choice prompts."""
    return defs.malformed_campaigns(Tables(spark, root).campaign)


def photo_campaigns_job(spark: SparkSession, root: str) -> DataFrame:
    """Photo-prompt flag per campaign."""
    return defs.photo_campaigns(Tables(spark, root).campaign)


def malformed_definition_audit(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Classify every definition; unparseable ones are copied to a quarantine table. Bad XML never fails the job."""
    folder = work_folder(spark, "malformed_definition_audit", out)
    audit = write_table(defs.classify_definitions(Tables(spark, root).campaign), f"{folder}/audit")
    audit.filter(F.col("status") == "unparseable").write.mode("errorifexists").parquet(f"{folder}/quarantine")
    return audit.select("campaign_id", "urn", "status", "n_bad")
