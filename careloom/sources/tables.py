"""Readers for the Parquet tables a deployment keeps in one folder per table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Tables of a deployment, as stored by the staging and resource jobs.
TABLES = [
    "medical_claim_stage",
    "rx_claim_stage",
    "beneficiary_stage",
    "vital_feed",
    "landing_line",
    "inbound_message",
    "fhir_resource",
    "inbound_bundle",
    "change_event",
    "attribution_usage",
    "value_set",
    "cclf_stage",
    "ehr_stage",
    "hedis_stage",
    "legacy_stage",
]


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` below ``tables_dir``."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def resources_of(spark: SparkSession, tables_dir: str, resource_type: str) -> DataFrame:
    """Stored resources of one type (the filter reaches the Parquet scan)."""
    df = read_table(spark, tables_dir, "fhir_resource")
    return df.filter(df.resource_type == resource_type)


def stream_source(spark: SparkSession, tables_dir: str, name: str) -> str:
    """Path to hand to a file stream for table ``name``.

    A table stored as a folder is streamed as the folder; a table stored as
    one file is streamed through a glob that matches exactly that file.
    """
    from careloom.sources import storage

    path = table_path(tables_dir, name)
    if storage.is_dir(spark, path):
        return path
    return path[:-1] + "[" + path[-1] + "]"
