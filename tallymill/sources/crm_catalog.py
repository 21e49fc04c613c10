"""Flatten the nested CRM catalog into stage, owner and property tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import alias_columns
from tallymill.functions.text import parse_double
from tallymill.operators.versions import get_latest_records


def stages(catalog_df: DataFrame) -> DataFrame:
    """Return all sales pipeline stage definitions, including duplicates; ``probability`` remains a string."""
    exploded_df = catalog_df.select(
        "*", F.posexplode("pipeline_def.stages").alias("position", "stage")
    )
    return exploded_df.filter("stage IS NOT NULL").selectExpr(
        "entry_id",
        "position",
        "pipeline_def.pipeline_id",
        "pipeline_def.pipeline_label",
        "stage.stage_id",
        "stage.stage_label",
        "nvl(stage.display_order, 0) AS display_order",
        "nvl(stage.metadata.probability, '') AS probability",
    )


def stage_lookup(catalog_df: DataFrame) -> DataFrame:
    """Return the latest definition for each stage id, so that joins to deals never fan out."""
    return get_latest_records(
        stages(catalog_df), ["stage_id"], ["entry_id", "position"]
    ).select(
        "stage_id",
        "stage_label",
        "display_order",
        *alias_columns(
            stage_probability=F.nvl(parse_double("probability"), F.lit(0.0))
        ),
    )


def owners(catalog_df: DataFrame) -> DataFrame:
    """Return all owner (sales rep) definitions, with nulls replaced by empty strings."""
    fields = ("owner_id", "email", "first_name", "last_name")
    return catalog_df.filter("owner_def IS NOT NULL").selectExpr(
        "entry_id", *(f"nvl(owner_def.{field}, '') AS {field}" for field in fields)
    )


def owner_lookup(catalog_df: DataFrame) -> DataFrame:
    """Return one row per owner id, with the full name from its latest definition."""
    owners_df = catalog_df.filter("owner_def.owner_id IS NOT NULL").selectExpr(
        "entry_id",
        "owner_def.owner_id",
        "trim(concat_ws(' ', owner_def.first_name, owner_def.last_name)) AS owner_name",
    )
    return get_latest_records(owners_df, ["owner_id"], ["entry_id"]).drop("entry_id")


def properties(catalog_df: DataFrame) -> DataFrame:
    """Return the data dictionary: all property definitions, with choice labels joined into a single string."""
    return (
        catalog_df.filter("property_def IS NOT NULL")
        .select("entry_id", "property_def.*")
        .withColumn("choices", F.array_join("choices.choice_label", "; "))
        .fillna("", ["field_type", "group_name", "description", "choices"])
        .fillna(False, ["has_unique_value", "hidden"])
    )
