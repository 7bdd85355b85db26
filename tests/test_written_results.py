"""What jobs write beside their result."""

import json

from careloom import jobs


def test_staging_tables_hold_each_line_once(spark, odd, tmp_path):
    root = str(tmp_path / "staging")
    rows = jobs.stage_tilde_vital_file(spark, odd, root)
    jobs.stage_tilde_vital_file(spark, odd, root)  # the same files again
    table = spark.read.parquet(f"{root}/gap_vital")
    assert table.count() == rows.count() > 0
    assert set(rows.columns) < set(table.columns) and table.filter("file_status = 'loaded' AND created_ts IS NOT NULL").count() == table.count()


def test_roster_validation_writes_counts_and_failed_rows(spark, odd, tmp_path):
    errors = jobs.validate_roster_fields(spark, odd, str(tmp_path / "report"))
    failed = errors.select("row_id").distinct().count()
    assert failed > 0
    counts = spark.read.parquet(str(tmp_path / "report" / "counts"))
    assert counts.agg({"failed": "sum"}).first()[0] == failed
    assert spark.read.option("header", True).option("multiLine", True).csv(str(tmp_path / "report" / "rejects")).select("row_id").distinct().count() == failed


def test_rejected_entries_are_quarantined_with_their_errors(spark, odd, tmp_path):
    checked = jobs.validate_bundle_resources(spark, odd, str(tmp_path / "quarantine"))
    kept = spark.read.parquet(str(tmp_path / "quarantine"))
    assert kept.count() == checked.filter("NOT valid").count() > 0
    assert kept.filter("size(errors) = 0 OR resource_json IS NULL").count() == 0


def test_patient_bundles_are_lines_of_json(spark, odd, tmp_path):
    bundles = jobs.assemble_patient_bundles(spark, odd, str(tmp_path / "bundles"))
    lines = [json.loads(r.value) for r in spark.read.text(str(tmp_path / "bundles")).collect()]
    assert len(lines) == bundles.count() > 0
    for bundle in lines:
        held = {f"{e['resource']['resourceType']}/{e['resource']['id']}" for e in bundle["entry"]}
        patients = [name for name in held if name.startswith("Patient/")]
        assert bundle["resourceType"] == "Bundle" and len(patients) == 1


def test_load_status_adds_up(spark, odd, tmp_path):
    table = str(tmp_path / "status")
    once = jobs.bundle_load_status(spark, odd, table).count()
    assert jobs.bundle_load_status(spark, odd, table).count() == 2 * once > 0
