"""Vital values split into components, with rows written by hand."""

from __future__ import annotations

from datetime import date

from pyspark.sql import functions as F

from careloom.operators.vitals import landed_vital_observations, standardize_vitals


def test_units_and_pints(spark):
    rows = [("1", "TEMP", "102.1"), ("2", "TEMP", "37.2 C"), ("3", None, "3 pints"), ("4", "FLUID", "2 pints"), ("5", "TEMP", "refused")]
    got = standardize_vitals(spark.createDataFrame(rows, "row_id string, standard_vital string, vitals_value string")).collect()
    assert sorted((r.row_id, r.value, r.unit) for r in got) == [("1", 102.1, None), ("2", 37.2, "C"), ("3", 1.42, "L"), ("4", 0.95, "L")]


def test_vitals_without_a_code_are_named(spark):
    rows = [("1", None, "Weight", "77 kg"), ("2", " ", None, "5")]
    got = standardize_vitals(spark.createDataFrame(rows, "row_id string, standard_vital string, vitals_name string, vitals_value string")).collect()
    assert {r.row_id: r.component for r in got if r.row_id == "1"} == {"1": "29463-7"}
    assert all(r.component is not None for r in got)


def test_landed_vitals(spark):
    columns = "file_path string, line_number long, external_practice_id string, external_patient_id string, vital_code string, date_performed string, value string"
    path = "landing/t/gap/csv/vital/f"
    rows = [(path, 2, "A", "1", "BP", "01/02/2024", "1/2, 120/80"), (path, 3, None, "1", "WT", None, "10 lbs"), (path, 4, "A", "1", "WT", "x", "none"), (path, 5, "A", None, "WT", "x", "1")]
    found = landed_vital_observations(spark.createDataFrame(rows, columns)).orderBy("line_number", F.desc("component")).collect()
    assert [tuple(r)[1:] for r in found] == [
        (2, "systolic", "t", "A-1", "A-1-01/02/2024", date(2024, 1, 2), 120.0, "mm[Hg]"), (2, "diastolic", "t", "A-1", "A-1-01/02/2024", date(2024, 1, 2), 80.0, "mm[Hg]"),
        (3, "WT", "t", "-1", "-1-", None, 4.54, "kg"),
    ]
