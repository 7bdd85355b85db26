"""Job entry points: each reads the tables it needs below ``tables_dir`` and
returns the job's result as a lazy DataFrame.

Every function has the signature ``(spark, tables_dir) -> DataFrame``; the
operator it wraps does the work and can be called directly on any
DataFrames of the same shape.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careloom.functions.text import clean
from careloom.operators import bundles as bundle_ops
from careloom.operators import cda as cda_ops
from careloom.operators import claim_versions as version_ops
from careloom.operators import claims as claim_ops
from careloom.operators import enrolment as enrolment_ops
from careloom.operators import identity as identity_ops
from careloom.operators import measures as measure_ops
from careloom.operators import message_parties as party_ops
from careloom.operators import messages as message_ops
from careloom.operators import normalize as normalize_ops
from careloom.operators import events as event_ops
from careloom.operators import privacy as privacy_ops
from careloom.operators import quality as quality_ops
from careloom.operators import roster as roster_ops
from careloom.operators import staged_claims as staged_ops
from careloom.operators import vitals as vital_ops
from careloom.plans import analytical
from careloom.plans import bundles as bundle_plans
from careloom.plans import ehr_files, feeds, legacy, patient_merge, quality_program, shared_savings
from careloom.operators.upsert import SnapshotTable
from careloom.session import scratch_path
from careloom.sources import landing
from careloom.sources.tables import read_table, stream_source
from careloom.streaming import change_events as change_streams
from careloom.streaming import landing as landing_streams
from careloom.streaming import refresh as refresh_streams


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


# -- staged medical and pharmacy claims ------------------------------------


def claim_diagnosis_sequence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct diagnoses of each medical claim numbered by first position."""
    return claim_ops.claim_diagnosis_sequence(_t(spark, tables_dir, "medical_claim_stage"))


def claim_line_modifiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct non-blank service modifiers of each claim line."""
    return claim_ops.claim_line_modifiers(_t(spark, tables_dir, "medical_claim_stage"))


def claim_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed header per medical claim, replays collapsed."""
    return claim_ops.claim_headers(_t(spark, tables_dir, "medical_claim_stage"))


def claim_adjudication(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line and claim adjudication amounts as exact decimals."""
    return claim_ops.claim_adjudication(_t(spark, tables_dir, "medical_claim_stage"))


def parse_claim_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed claim dates from dirty text."""
    return claim_ops.parse_claim_dates(_t(spark, tables_dir, "medical_claim_stage"))


def lookup_diagnosis_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claim diagnoses with system and display from the code table."""
    return claim_ops.lookup_diagnosis_codes(
        _t(spark, tables_dir, "medical_claim_stage"), _t(spark, tables_dir, "value_set")
    )


def rx_claims_nested(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One pharmacy claim per claim id with its lines."""
    return claim_ops.rx_claims_nested(_t(spark, tables_dir, "rx_claim_stage"))


# -- member roster and usage reports ----------------------------------------


def roster_payers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct payers of the staged roster with deterministic keys."""
    return roster_ops.roster_payers(_t(spark, tables_dir, "beneficiary_stage"))


def roster_physicians(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One practitioner per NPI of the staged roster."""
    return roster_ops.roster_physicians(_t(spark, tables_dir, "beneficiary_stage"))


def standardize_demographics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standard demographic codes per roster row."""
    return roster_ops.standardize_demographics(_t(spark, tables_dir, "beneficiary_stage"))


def attribute_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One attributed provider per member from the usage reports."""
    return roster_ops.attribute_members(_t(spark, tables_dir, "attribution_usage"))


# -- data quality -------------------------------------------------------------


def check_staged_expectations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expectation report per staged medical-claim batch."""
    return quality_ops.check_expectations(_t(spark, tables_dir, "medical_claim_stage"), quality_ops.MEDICAL_CLAIM_SUITE)


def require_batch_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blank-key check per staged roster batch."""
    return quality_ops.require_batch_keys(_t(spark, tables_dir, "beneficiary_stage"))


def validate_roster_fields(spark: SparkSession, tables_dir: str, report_dir: str | None = None) -> DataFrame:
    """Field-rule errors of the staged roster; counts per batch and the failed rows are written to ``report_dir``."""
    roster = _t(spark, tables_dir, "beneficiary_stage")
    errors = quality_ops.validate_fields(roster)
    quality_ops.write_validation(roster, errors, report_dir or scratch_path(spark, "roster-validation"))
    return errors


# -- privacy ------------------------------------------------------------------


def encrypt_member_columns(spark: SparkSession, tables_dir: str, keys: DataFrame | None = None) -> DataFrame:
    """Member identifiers and names of staged claims encrypted under each tenant's key.

    ``keys`` holds one (tenant_id, key) row per tenant; whoever has it can decrypt the
    result.  Without it fresh keys are drawn, and the result is not meant to be read back.
    """
    claims = _t(spark, tables_dir, "medical_claim_stage").select("row_id", "tenant_id", *privacy_ops.MEMBER_COLUMNS)
    return privacy_ops.encrypt_columns(claims, privacy_ops.generate_tenant_keys(claims) if keys is None else keys)


def mask_identifiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Masked tax and plan ids of the staged roster."""
    return privacy_ops.mask_identifiers(_t(spark, tables_dir, "beneficiary_stage"))


def generalize_demographics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Generalised roster birth and death dates and ages."""
    return privacy_ops.generalize_demographics(_t(spark, tables_dir, "beneficiary_stage"))


def shift_claim_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claim dates shifted around the claim start, distances kept."""
    return privacy_ops.shift_claim_dates(_t(spark, tables_dir, "medical_claim_stage"))


def mask_member_contact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roster names, address and phone replaced by placeholders."""
    return privacy_ops.mask_member_contact(_t(spark, tables_dir, "beneficiary_stage"))


def deidentify_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The roster with every identifying value masked, generalised or shifted."""
    return privacy_ops.deidentify_roster(_t(spark, tables_dir, "beneficiary_stage"))


# -- analytical tables from stored resources ---------------------------------


def _resources(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _t(spark, tables_dir, "fhir_resource")


def flatten_patient(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Analytical patient rows, one per patient and contact."""
    return analytical.flatten_patient(_resources(spark, tables_dir))


def flatten_encounter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Analytical encounter rows."""
    return analytical.flatten_encounter(_resources(spark, tables_dir))


def flatten_observation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Analytical observation rows, one per observation and component."""
    return analytical.flatten_observation(_resources(spark, tables_dir))


def flatten_condition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Analytical condition rows."""
    return analytical.flatten_condition(_resources(spark, tables_dir))


def flatten_procedure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Analytical procedure rows."""
    return analytical.flatten_procedure(_resources(spark, tables_dir))


def flatten_allergy_intolerance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Analytical allergy rows."""
    return analytical.flatten_allergy_intolerance(_resources(spark, tables_dir))


def flatten_immunization(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Analytical immunization rows."""
    return analytical.flatten_immunization(_resources(spark, tables_dir))


def flatten_medication(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Analytical medication rows, one per medication and ingredient."""
    return analytical.flatten_medication(_resources(spark, tables_dir))


def flatten_medication_request(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Analytical prescription rows."""
    return analytical.flatten_medication_request(_resources(spark, tables_dir))


def flatten_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Analytical coverage rows."""
    return analytical.flatten_coverage(_resources(spark, tables_dir))


def flatten_insurance_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Analytical insurance-plan rows."""
    return analytical.flatten_insurance_plan(_resources(spark, tables_dir))


def flatten_medical_claim(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Analytical medical-claim headers."""
    return analytical.flatten_medical_claim(_resources(spark, tables_dir))


def flatten_medical_claim_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Analytical medical-claim lines."""
    return analytical.flatten_medical_claim_line(_resources(spark, tables_dir))


def flatten_rx_claim(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Analytical pharmacy claims."""
    return analytical.flatten_rx_claim(_resources(spark, tables_dir))


def flatten_practice_payer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Organizations routed to the practice and payer tables."""
    return analytical.flatten_practice_payer(_resources(spark, tables_dir))


def flatten_facility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Analytical facility rows."""
    return analytical.flatten_facility(_resources(spark, tables_dir))


def flatten_payer_practice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payer-practice affiliations, one per practice."""
    return analytical.flatten_payer_practice(_resources(spark, tables_dir))


def flatten_provider(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Analytical provider rows."""
    return analytical.flatten_provider(_resources(spark, tables_dir))


def flatten_provider_practice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Analytical provider-practice rows."""
    return analytical.flatten_provider_practice(_resources(spark, tables_dir))


def flatten_measure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Analytical measure rows from calculation events and their reports."""
    return analytical.flatten_measure(_t(spark, tables_dir, "change_event"), _resources(spark, tables_dir))


# -- change events and streaming refresh --------------------------------------


def changed_resources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct resources named by create or update events."""
    return event_ops.changed_resources(_t(spark, tables_dir, "change_event"))


def route_change_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the change events through the routing job and read what it wrote."""
    schema = _t(spark, tables_dir, "change_event").schema
    run = scratch_path(spark, "route_change_events")
    events = change_streams.read_event_stream(spark, stream_source(spark, tables_dir, "change_event"), schema)
    query = change_streams.start_routing(events, f"{run}/routed", f"{run}/checkpoint")
    query.awaitTermination()
    return change_streams.read_routed(spark, f"{run}/routed")


def refresh_analytical_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the change events into the patient analytical table and read it back."""
    schema = _t(spark, tables_dir, "change_event").schema
    resources = _resources(spark, tables_dir)
    run = scratch_path(spark, "refresh_analytical_tables")
    spec = analytical.ANALYTICAL_TABLES["patient"]
    table = SnapshotTable(spark, f"{run}/patient", spec.build(resources).schema)
    events = change_streams.read_event_stream(spark, stream_source(spark, tables_dir, "change_event"), schema)
    query = change_streams.start_refresh(events, resources, table, spec.build, spec.resource_type, spec.parent, f"{run}/checkpoint")
    query.awaitTermination()
    return table.current().select("patient_id", "contact_index", "member_id", "gender", "birth_month", "practice_id")


def refresh_all_analytical_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the change events into all analytical tables; how many rows each refreshed resource has there."""
    stored, resources = _t(spark, tables_dir, "change_event"), _resources(spark, tables_dir)
    run = scratch_path(spark, "refresh_all_analytical_tables")
    store = refresh_streams.analytical_store(spark, f"{run}/tables", stored, resources)
    events = change_streams.read_event_stream(spark, stream_source(spark, tables_dir, "change_event"), stored.schema)
    refresh_streams.start_refresh_all(events, resources, store, f"{run}/checkpoint").awaitTermination()
    return refresh_streams.refreshed_rows(store)


# -- landed files ---------------------------------------------------------------


def route_landing_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed file with tenant, source, format, type, layout and line count."""
    return landing.route_files(_t(spark, tables_dir, "landing_line"))


def _staged(spark: SparkSession, tables_dir: str, layout: str, staging_root: str | None) -> DataFrame:
    """Rows of one layout of landed files, appended to its staging table with audit columns.

    Lines that the table holds already are not added again.  Without ``staging_root`` the
    table is a new one in the checkpoint folder.
    """
    return landing_streams.stage_layout(_t(spark, tables_dir, "landing_line"), layout, staging_root or scratch_path(spark, "staging"))


def stage_crosswalk_file(spark: SparkSession, tables_dir: str, staging_root: str | None = None) -> DataFrame:
    """Parsed identifier-crosswalk rows."""
    return _staged(spark, tables_dir, "cclf/zc9", staging_root)


def stage_hedis_diagnosis_file(spark: SparkSession, tables_dir: str, staging_root: str | None = None) -> DataFrame:
    """Parsed quality-program diagnosis rows."""
    return _staged(spark, tables_dir, "ncqa_hedis/diag", staging_root)


def stage_surgical_history_file(spark: SparkSession, tables_dir: str, staging_root: str | None = None) -> DataFrame:
    """Parsed surgical-history rows."""
    return _staged(spark, tables_dir, "ecw/surgical_history", staging_root)


def stage_tilde_vital_file(spark: SparkSession, tables_dir: str, staging_root: str | None = None) -> DataFrame:
    """Parsed tilde-quoted vital rows."""
    return _staged(spark, tables_dir, "gap/vital", staging_root)


def stage_practice_roster_file(spark: SparkSession, tables_dir: str, staging_root: str | None = None) -> DataFrame:
    """Parsed practice-roster rows with the control-count check."""
    return _staged(spark, tables_dir, "roster/practice_roster", staging_root)


def ingest_landing_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the landed lines into per-layout staging tables; report rows staged per file."""
    schema = _t(spark, tables_dir, "landing_line").schema
    run = scratch_path(spark, "ingest_landing_stream")
    query = landing_streams.start_ingest(
        spark, stream_source(spark, tables_dir, "landing_line"), schema, f"{run}/staging", f"{run}/checkpoint"
    )
    query.awaitTermination()
    return landing_streams.staged_summary(spark, f"{run}/staging")


# -- incoming bundles and patient identity ----------------------------------------


def _entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bundle_ops.read_bundles(_t(spark, tables_dir, "inbound_bundle"))


def read_bundles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incoming bundles split into one row per entry."""
    return _entries(spark, tables_dir)


def type_identifiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identifiers of incoming patients with type codes."""
    return bundle_ops.type_identifiers(_entries(spark, tables_dir))


def validate_bundle_resources(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Required-field errors of every incoming entry; rejected entries are written whole to ``quarantine_dir``."""
    entries = _entries(spark, tables_dir)
    _, rejected = bundle_ops.quarantine(bundle_ops.validate_entries(entries))
    rejected.write.mode("append").parquet(quarantine_dir or scratch_path(spark, "quarantine"))
    return bundle_ops.validate_bundle_resources(entries)


def rewrite_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolution of every first-level reference of incoming entries."""
    return bundle_ops.rewrite_references(_entries(spark, tables_dir))


def match_or_create_patients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored or new id of every incoming patient."""
    return identity_ops.match_or_create_patients(_entries(spark, tables_dir), _resources(spark, tables_dir))


def link_patient_identities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored and incoming patient records grouped into identities."""
    return identity_ops.link_patient_identities(_entries(spark, tables_dir), _resources(spark, tables_dir))


def resolve_claim_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored patient of every staged claim member."""
    return identity_ops.resolve_claim_members(_t(spark, tables_dir, "medical_claim_stage"), _resources(spark, tables_dir))


def resolve_scoped_patients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored patient of every EHR vital row by record number within its practice."""
    return identity_ops.resolve_scoped_patients(_t(spark, tables_dir, "vital_feed"), _resources(spark, tables_dir))


def complete_race_ethnicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Race categories and text of every stored patient."""
    patients = _resources(spark, tables_dir).filter("resource_type = 'Patient'")
    return normalize_ops.complete_race_ethnicity(patients)


def normalize_resources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised dates, names, gender, periods and type defaults of stored resources."""
    return normalize_ops.normalize_resources(_resources(spark, tables_dir))


def assemble_patient_bundles(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One bundle per stored patient with its resources; each is also written as a line of JSON to ``out_dir``."""
    bundles = bundle_plans.assemble_patient_bundles(_resources(spark, tables_dir))
    bundle_plans.write_bundles(bundles, out_dir or scratch_path(spark, "patient-bundles"))
    return bundles


def load_bundles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome of loading every incoming entry into the resource store."""
    return bundle_plans.load_bundles(_t(spark, tables_dir, "inbound_bundle"), _resources(spark, tables_dir))


def settle_bundle_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the incoming bundles, writing new resources and quarantined entries, and tell what became of each entry."""
    run = scratch_path(spark, "settle_bundle_entries")
    bundle_plans.load_bundles(_t(spark, tables_dir, "inbound_bundle"), _resources(spark, tables_dir), bundle_plans.MATCHED_TYPES).write.parquet(f"{run}/entries")
    loaded = spark.read.parquet(f"{run}/entries")
    bundle_plans.write_load(loaded, f"{run}/store", f"{run}/quarantine")
    return bundle_plans.settled(loaded)


def bundle_load_status(spark: SparkSession, tables_dir: str, status_table: str | None = None) -> DataFrame:
    """Loaded resource ids per bundle and type, appended to ``status_table`` (a new table when not given)."""
    loaded = bundle_plans.load_bundles(_t(spark, tables_dir, "inbound_bundle"), _resources(spark, tables_dir))
    status = bundle_plans.bundle_load_status(loaded).withColumn("loaded_ts", F.current_timestamp())
    path = status_table or scratch_path(spark, "bundle_load_status")
    status.write.mode("append").parquet(path)
    return spark.read.parquet(path)


# -- HL7 and X12 messages ---------------------------------------------------------


def _hl7(spark: SparkSession, tables_dir: str) -> DataFrame:
    return message_ops.hl7_segments(_t(spark, tables_dir, "inbound_message"))


def hl7_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordered messages and segments of HL7 files."""
    return _hl7(spark, tables_dir).drop("component_sep", "repetition_sep")


def hl7_admission_encounters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One encounter per HL7 admission message."""
    return message_ops.hl7_admission_encounters(_hl7(spark, tables_dir))


def hl7_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One result per OBX of HL7 result messages."""
    return message_ops.hl7_results(_hl7(spark, tables_dir))


def hl7_vaccinations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One immunization per RXA of HL7 vaccination messages."""
    return message_ops.hl7_vaccinations(_hl7(spark, tables_dir))


def hl7_senders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct sending facilities of HL7 files per tenant."""
    return message_ops.hl7_senders(_hl7(spark, tables_dir), _t(spark, tables_dir, "inbound_message"))


def lab_panels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tenant, patient, encounter and test: first test time, last result time and results."""
    return message_ops.lab_panels(_hl7(spark, tables_dir), _t(spark, tables_dir, "inbound_message"))


def x12_claim_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Service lines of 837 professional claims with their loop context."""
    return message_ops.x12_claim_lines(message_ops.x12_segments(_t(spark, tables_dir, "inbound_message")))


def x12_claim_diagnoses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct ordered diagnoses of each 837 claim."""
    return message_ops.x12_claim_diagnoses(message_ops.x12_segments(_t(spark, tables_dir, "inbound_message")))


# -- C-CDA documents and EHR vitals -------------------------------------------------


def cda_section_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coded entries of C-CDA documents by section."""
    return cda_ops.cda_section_entries(_t(spark, tables_dir, "inbound_message")).drop("tenant_id")


def cda_to_resources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated resources built from C-CDA documents."""
    return cda_ops.cda_to_resources(_t(spark, tables_dir, "inbound_message"))


def standardize_vitals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coded numeric components of free-text vital values."""
    return vital_ops.standardize_vitals(_t(spark, tables_dir, "vital_feed"))


def code_vitals_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vital-name codes from the code table."""
    return vital_ops.code_vitals_by_name(_t(spark, tables_dir, "vital_feed"), _t(spark, tables_dir, "value_set"))


def vitals_to_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observation resources for EHR vitals matched to stored patients."""
    vitals = _t(spark, tables_dir, "vital_feed")
    patients = identity_ops.resolve_scoped_patients(vitals, _resources(spark, tables_dir))
    return vital_ops.vitals_to_observations(vitals, patients)


# -- staged feeds to resources ------------------------------------------------------


def medical_claim_to_resources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One bundle of linked resources per staged medical claim."""
    return feeds.medical_claim_resources(_t(spark, tables_dir, "medical_claim_stage"), as_bundles=True)


def rx_claim_to_resources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Linked medication, request, claim and response resources of staged pharmacy claims."""
    return feeds.rx_claim_resources(_t(spark, tables_dir, "rx_claim_stage"))


def member_roster_to_resources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payer, practitioner, patient and coverage resources of the staged roster."""
    return feeds.member_roster_resources(_t(spark, tables_dir, "beneficiary_stage"))


def hl7_admissions_to_resources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Linked patient, encounter, practitioner and condition resources of HL7 admissions."""
    return feeds.hl7_admission_resources(_t(spark, tables_dir, "inbound_message"))


def hl7_results_to_resources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and result observations of HL7 result messages, one bundle per message."""
    return feeds.hl7_result_resources(_t(spark, tables_dir, "inbound_message"))


def hl7_vaccinations_to_resources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Immunizations of HL7 vaccination messages, one bundle per message."""
    return feeds.hl7_vaccination_resources(_t(spark, tables_dir, "inbound_message"))


def practice_roster_to_resources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Practice and payer organizations and their affiliations from landed practice rosters."""
    return feeds.practice_roster_resources(landing.stage_practice_roster(_t(spark, tables_dir, "landing_line")))


def x12_claims_to_resources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Linked claim, patient and payer resources of 837 files."""
    return feeds.x12_claim_resources(_t(spark, tables_dir, "inbound_message"))


def cclf_claims_to_resources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claims, beneficiaries and their linked resources of shared-savings files."""
    crosswalk = landing.stage_crosswalk(_t(spark, tables_dir, "landing_line"))
    return shared_savings.shared_savings_resources(_t(spark, tables_dir, "cclf_stage"), crosswalk)


def quality_program_feeds_to_resources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patients, coverages, encounters, conditions, observations and claims of quality-program files."""
    diagnoses = landing.stage_hedis_diagnosis(_t(spark, tables_dir, "landing_line"))
    return quality_program.quality_program_resources(_t(spark, tables_dir, "hedis_stage"), diagnoses)


def ehr_feeds_to_resources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patients, encounters and clinical resources of EHR files, vitals and surgical histories."""
    vitals = _t(spark, tables_dir, "vital_feed").withColumn("patient_id", clean("patient_id"))
    scoped = vitals.select("row_id", F.lit(None).cast("string").alias("_p"), "tenant_id", "apuid", "patient_id")
    patients = scoped.select("row_id", identity_ops_patient_id().alias("patient_resource_id"))
    obs = feeds.vital_observation_resources(vitals, vital_ops.vitals_to_observations(vitals, patients))
    surgeries = landing.stage_surgical_history(_t(spark, tables_dir, "landing_line")).withColumn("patient_id", clean("patient_id"))
    procs = feeds.surgical_history_resources(surgeries)
    keys = ["tenant_id", "apuid", "patient_id"]
    named = vitals.select(*keys).union(surgeries.withColumn("tenant_id", landing.path_parts()["tenant"]).select(*keys))
    files = ehr_files.ehr_resources(_t(spark, tables_dir, "ehr_stage"), named)
    return feeds.distinct_resources(obs.unionByName(procs).unionByName(files))


def identity_ops_patient_id():
    """Practice-scoped patient id of an EHR row (tenant, practice, record number)."""
    from careloom.functions.keys import natural_id

    return natural_id("Patient", F.col("tenant_id"), F.col("apuid"), F.col("patient_id"))


def migrate_legacy_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legacy directory, patient, clinical and claim exports as linked resources; rejects flagged."""
    return legacy.migrate_exports(_t(spark, tables_dir, "legacy_stage"), _resources(spark, tables_dir))


def claims_to_analytical_end_to_end(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged claims through resources and load into the claim-line analytical table.

    The built resources are the hand-off between the two halves, so they are
    written once to the shared checkpoint folder; the load and the claim
    filter read that copy instead of building the resources again.  It is a
    Parquet table, whose size Spark knows when it chooses the joins; a
    checkpoint counts as small as the staged files it came from, and its ids
    would be broadcast through the driver.
    """
    path = scratch_path(spark, "claim-resources")
    feeds.medical_claim_resources(_t(spark, tables_dir, "medical_claim_stage")).write.parquet(path)
    built = spark.read.parquet(path)
    store = feeds.load_resources(_resources(spark, tables_dir), built, "2026-01-01 00:00:00")
    claims = built.filter(F.col("resource_type") == "Claim").select("resource_id")
    loaded = store.join(claims, "resource_id", "left_semi")
    return analytical.flatten_medical_claim_line(loaded)


# -- claim versions, encounters, cost and enrolment ---------------------------------


def final_claim_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Families of adjusted medical claims and the versions that count."""
    return version_ops.final_claim_versions(_t(spark, tables_dir, "medical_claim_stage"))


def member_monthly_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cost of care per member and month over final medical and pharmacy claims."""
    return version_ops.member_monthly_cost(_t(spark, tables_dir, "medical_claim_stage"), _t(spark, tables_dir, "rx_claim_stage"))


def medical_claim_encounters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The encounter behind each staged medical claim."""
    return version_ops.medical_claim_encounters(_t(spark, tables_dir, "medical_claim_stage"))


def member_enrolment_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Continuous enrolment of each quality-program member; unusable rows are written with their reasons."""
    staged = _t(spark, tables_dir, "hedis_stage")
    enrolment_ops.unusable_enrolment(staged).write.parquet(scratch_path(spark, "enrolment-rejects"))
    return enrolment_ops.member_enrolment_spans(staged)


# -- people and organizations of messages, and practice rates -------------------------


def hl7_patients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patients of all HL7 messages with their latest demographics."""
    return party_ops.hl7_patients(_hl7(spark, tables_dir), _t(spark, tables_dir, "inbound_message"))


def hl7_allergies_coverages_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allergies, coverages and related persons of HL7 messages."""
    return party_ops.hl7_allergies_coverages_contacts(_hl7(spark, tables_dir))


def x12_claim_parties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subscriber, payer and billing provider of each 837 claim."""
    return party_ops.x12_claim_parties(message_ops.x12_segments(_t(spark, tables_dir, "inbound_message")))


def practice_measure_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality-measure rates of each practice."""
    return measure_ops.practice_measure_rates(flatten_measure(spark, tables_dir))


# -- whole records of staged files ----------------------------------------------------


def cclf_institutional_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole institutional claims of the shared-savings program."""
    return staged_ops.institutional_claims(_t(spark, tables_dir, "cclf_stage"))


def shared_savings_beneficiaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current beneficiaries of the shared-savings program with their previous identifiers."""
    return staged_ops.beneficiaries(_t(spark, tables_dir, "cclf_stage"), landing.stage_crosswalk(_t(spark, tables_dir, "landing_line")))


def ehr_notes_to_questionnaires(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Structured EHR notes, nested by encounter and category."""
    return staged_ops.note_questionnaires(_t(spark, tables_dir, "ehr_stage"))


def gap_vitals_to_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observations of landed care-gap vital files."""
    return vital_ops.landed_vital_observations(landing.stage_tilde_vital(_t(spark, tables_dir, "landing_line")))


def merge_duplicate_patients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored patients merged into one record per person; the merged store is written too."""
    resources = _resources(spark, tables_dir)
    survivors = patient_merge.persons(resources).checkpoint()
    patient_merge.merged_store(resources, survivors).write.parquet(scratch_path(spark, "merged-store"))
    return patient_merge.merged_patients(resources, survivors)
