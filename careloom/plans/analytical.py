"""Analytical tables flattened from stored FHIR resources.

Each ``flatten_<table>`` takes rows of the resource store (``resource_id``,
``resource_type``, ``last_updated``, ``body``), parses only the elements it
reads and returns one wide, flat row per resource (or per resource and
child, for tables keyed by a child index).  All of it is projection and
``posexplode``: no joins and no shuffles, except the payer-practice table,
which keeps one affiliation per practice with a skew-safe aggregate.

``ANALYTICAL_TABLES`` records, for each table, the resource type it reads,
its key columns and the parent key whose rows are replaced on upsert.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careloom.functions import fhir as fx
from careloom.functions._util import explode_rows
from careloom.functions.dates import parse_instant
from careloom.functions.fhir import (
    ADDRESS,
    CODEABLE,
    CONTACT_POINT,
    EXTENSION,
    IDENTIFIER,
    MONEY,
    PERIOD,
    QUANTITY,
    REFERENCE,
)

RACE_EXTENSION_SUFFIX = "us-core-race"
MEDICAL_CLAIM_TYPES = ["institutional", "professional"]


def _parsed(resources: DataFrame, resource_type: str, schema: str) -> DataFrame:
    rows = resources.filter(F.col("resource_type") == resource_type)
    return rows.select("resource_id", "last_updated", fx.parse("body", schema).alias("r"))


# -- Patient ---------------------------------------------------------------------

PATIENT_SCHEMA = fx.resource_schema(
    identifier=f"array<{IDENTIFIER}>",
    active="boolean",
    gender="string",
    birthDate="string",
    deceasedDateTime="string",
    address=f"array<{ADDRESS}>",
    extension=f"array<{EXTENSION}>",
    managingOrganization=REFERENCE,
    contact=f"array<struct<relationship:array<{CODEABLE}>,gender:string,address:{ADDRESS}>>",
)


def race_categories(extensions) -> F.Column:
    """ombCategory codes of the race extension, in order."""
    race = fx.first(F.filter(extensions, lambda e: e["url"].endswith(RACE_EXTENSION_SUFFIX)))
    cats = F.filter(race["extension"], lambda x: x["url"] == "ombCategory")
    return F.transform(cats, lambda x: x["valueCoding"]["code"])


def flatten_patient(resources: DataFrame) -> DataFrame:
    """One row per patient and contact; typed identifiers, month-cut dates, no names."""
    p = _parsed(resources, "Patient", PATIENT_SCHEMA)
    r = F.col("r")
    ids = r["identifier"]
    addr = fx.first(r["address"])
    base = p.select(
        F.col("resource_id").alias("patient_id"),
        fx.identifier_value(ids, "RI").alias("member_id"),
        fx.identifier_value(ids, "SN").alias("subscriber_id"),
        fx.identifier_value(ids, "MB").alias("member_mbi"),
        fx.identifier_value(ids, "MA").alias("medicaid_id"),
        r["active"].alias("active"),
        r["gender"].alias("gender"),
        F.trunc(fx.date_of(r["birthDate"]), "month").alias("birth_month"),
        F.trunc(fx.date_of(r["deceasedDateTime"]), "month").alias("deceased_month"),
        addr["city"].alias("city"),
        addr["state"].alias("state"),
        addr["postalCode"].alias("zip"),
        fx.first(race_categories(r["extension"])).alias("race_code"),
        fx.ref_id(r["managingOrganization"]).alias("practice_id"),
        r["contact"].alias("contacts"),
    )
    out = base.select("*", F.posexplode_outer("contacts").alias("pos", "contact"))
    return out.select(
        "patient_id",
        F.coalesce(F.col("pos") + 1, F.lit(0)).cast("int").alias("contact_index"),
        "member_id",
        "subscriber_id",
        "member_mbi",
        "medicaid_id",
        "active",
        "gender",
        "birth_month",
        "deceased_month",
        "city",
        "state",
        "zip",
        "race_code",
        "practice_id",
        fx.first_code(fx.first(F.col("contact")["relationship"])).alias("contact_relationship"),
    )


# -- Encounter -------------------------------------------------------------------

ENCOUNTER_SCHEMA = fx.resource_schema(
    status="string",
    subject=REFERENCE,
    **{"class": "struct<system:string,code:string,display:string>"},
    type=f"array<{CODEABLE}>",
    period=PERIOD,
    hospitalization=f"struct<admitSource:{CODEABLE},dischargeDisposition:{CODEABLE}>",
    location=f"array<struct<location:{REFERENCE}>>",
    serviceProvider=REFERENCE,
)


def flatten_encounter(resources: DataFrame) -> DataFrame:
    """One row per encounter: class, type, UTC period, admit source, disposition, facility."""
    p = _parsed(resources, "Encounter", ENCOUNTER_SCHEMA)
    r = F.col("r")
    return p.select(
        F.col("resource_id").alias("encounter_id"),
        fx.ref_id(r["subject"]).alias("patient_id"),
        r["status"].alias("status"),
        r["class"]["code"].alias("class_code"),
        fx.first_code(fx.first(r["type"])).alias("type_code"),
        parse_instant(r["period"]["start"]).alias("period_start"),
        parse_instant(r["period"]["end"]).alias("period_end"),
        fx.first_code(r["hospitalization"]["admitSource"]).alias("admit_source"),
        fx.first_code(r["hospitalization"]["dischargeDisposition"]).alias("disposition"),
        fx.ref_id(fx.first(r["location"])["location"]).alias("facility_id"),
        fx.ref_id(r["serviceProvider"]).alias("practice_id"),
    )


# -- Observation -------------------------------------------------------------------

_RANGE = "struct<low:struct<value:double,unit:string>,high:struct<value:double,unit:string>,text:string>"
OBSERVATION_SCHEMA = fx.resource_schema(
    status="string",
    subject=REFERENCE,
    code=CODEABLE,
    effectiveDateTime="string",
    effectivePeriod=PERIOD,
    valueQuantity=QUANTITY,
    interpretation=f"array<{CODEABLE}>",
    referenceRange=f"array<{_RANGE}>",
    component=f"array<struct<code:{CODEABLE},valueQuantity:{QUANTITY}>>",
)


def flatten_observation(resources: DataFrame) -> DataFrame:
    """One row per observation and component (index 0 when there are no components)."""
    p = _parsed(resources, "Observation", OBSERVATION_SCHEMA)
    r = F.col("r")
    rng = fx.first(r["referenceRange"])
    base = p.select(
        F.col("resource_id").alias("observation_id"),
        fx.ref_id(r["subject"]).alias("patient_id"),
        r["status"].alias("status"),
        fx.first_code(r["code"]).alias("obs_code"),
        r["valueQuantity"].alias("obs_value"),
        fx.first_code(fx.first(r["interpretation"])).alias("interpretation"),
        rng["low"]["value"].alias("range_low"),
        rng["high"]["value"].alias("range_high"),
        parse_instant(F.coalesce(r["effectiveDateTime"], r["effectivePeriod"]["start"])).alias("effective_start"),
        r["component"].alias("components"),
    )
    out = base.select("*", F.posexplode_outer("components").alias("pos", "comp"))
    is_comp = F.col("pos").isNotNull()
    qty = F.when(is_comp, F.col("comp")["valueQuantity"]).otherwise(F.col("obs_value"))
    return out.select(
        "observation_id",
        F.coalesce(F.col("pos") + 1, F.lit(0)).cast("int").alias("component_index"),
        "patient_id",
        "status",
        F.when(is_comp, fx.first_code(F.col("comp")["code"])).otherwise(F.col("obs_code")).alias("code"),
        qty["value"].alias("value"),
        qty["unit"].alias("unit"),
        "interpretation",
        "range_low",
        "range_high",
        "effective_start",
    )


# -- Condition, Procedure, AllergyIntolerance, Immunization ----------------------

CONDITION_SCHEMA = fx.resource_schema(
    subject=REFERENCE,
    clinicalStatus=CODEABLE,
    verificationStatus=CODEABLE,
    severity=CODEABLE,
    code=CODEABLE,
    onsetDateTime="string",
    abatementDateTime="string",
)


def flatten_condition(resources: DataFrame) -> DataFrame:
    """One row per condition: statuses, severity, code, onset and abatement dates."""
    p = _parsed(resources, "Condition", CONDITION_SCHEMA)
    r = F.col("r")
    coding = fx.first_coding(r["code"])
    return p.select(
        F.col("resource_id").alias("condition_id"),
        fx.ref_id(r["subject"]).alias("patient_id"),
        fx.first_code(r["clinicalStatus"]).alias("clinical_status"),
        fx.first_code(r["verificationStatus"]).alias("verification_status"),
        fx.first_code(r["severity"]).alias("severity"),
        coding["code"].alias("code"),
        coding["system"].alias("code_system"),
        fx.date_of(r["onsetDateTime"]).alias("onset"),
        fx.date_of(r["abatementDateTime"]).alias("abatement"),
    )


PROCEDURE_SCHEMA = fx.resource_schema(
    subject=REFERENCE,
    status="string",
    code=CODEABLE,
    performedPeriod=PERIOD,
    outcome=CODEABLE,
)


def flatten_procedure(resources: DataFrame) -> DataFrame:
    """One row per procedure: code, status, performed period and outcome text."""
    p = _parsed(resources, "Procedure", PROCEDURE_SCHEMA)
    r = F.col("r")
    return p.select(
        F.col("resource_id").alias("procedure_id"),
        fx.ref_id(r["subject"]).alias("patient_id"),
        r["status"].alias("status"),
        fx.first_code(r["code"]).alias("code"),
        fx.date_of(r["performedPeriod"]["start"]).alias("performed_start"),
        fx.date_of(r["performedPeriod"]["end"]).alias("performed_end"),
        fx.blank_to_null(r["outcome"]["text"]).alias("outcome"),
    )


ALLERGY_SCHEMA = fx.resource_schema(
    patient=REFERENCE,
    clinicalStatus=CODEABLE,
    criticality="string",
    code=CODEABLE,
    reaction=f"array<struct<manifestation:array<{CODEABLE}>,severity:string>>",
)


def flatten_allergy_intolerance(resources: DataFrame) -> DataFrame:
    """One row per allergy: status, criticality, code, first manifestation and severity."""
    p = _parsed(resources, "AllergyIntolerance", ALLERGY_SCHEMA)
    r = F.col("r")
    reaction = fx.first(r["reaction"])
    return p.select(
        F.col("resource_id").alias("allergy_id"),
        fx.ref_id(r["patient"]).alias("patient_id"),
        fx.first_code(r["clinicalStatus"]).alias("clinical_status"),
        r["criticality"].alias("criticality"),
        fx.first_code(r["code"]).alias("code"),
        fx.first_code(fx.first(reaction["manifestation"])).alias("manifestation"),
        reaction["severity"].alias("severity"),
    )


IMMUNIZATION_SCHEMA = fx.resource_schema(
    patient=REFERENCE,
    status="string",
    vaccineCode=CODEABLE,
    occurrenceDateTime="string",
    lotNumber="string",
    site=CODEABLE,
    route=CODEABLE,
    doseQuantity=QUANTITY,
)


def flatten_immunization(resources: DataFrame) -> DataFrame:
    """One row per immunization: vaccine, date, lot, site, route and dose."""
    p = _parsed(resources, "Immunization", IMMUNIZATION_SCHEMA)
    r = F.col("r")
    return p.select(
        F.col("resource_id").alias("immunization_id"),
        fx.ref_id(r["patient"]).alias("patient_id"),
        r["status"].alias("status"),
        fx.first_code(r["vaccineCode"]).alias("vaccine_code"),
        fx.date_of(r["occurrenceDateTime"]).alias("occurrence"),
        r["lotNumber"].alias("lot"),
        fx.first_code(r["site"]).alias("site"),
        fx.first_code(r["route"]).alias("route"),
        r["doseQuantity"]["value"].alias("dose_value"),
        r["doseQuantity"]["unit"].alias("dose_unit"),
    )


# -- Medication, MedicationRequest ------------------------------------------------

MEDICATION_SCHEMA = fx.resource_schema(
    code=CODEABLE,
    form=CODEABLE,
    batch="struct<lotNumber:string>",
    ingredient=f"array<struct<itemCodeableConcept:{CODEABLE},itemReference:{REFERENCE},"
    "strength:struct<numerator:struct<value:double,unit:string>>>>",
)


def flatten_medication(resources: DataFrame) -> DataFrame:
    """One row per medication and ingredient (index 0 when there are none)."""
    p = _parsed(resources, "Medication", MEDICATION_SCHEMA)
    r = F.col("r")
    base = p.select(
        F.col("resource_id").alias("medication_id"),
        fx.first_code(r["code"]).alias("code"),
        r["form"]["text"].alias("form"),
        r["batch"]["lotNumber"].alias("lot"),
        r["ingredient"].alias("ingredients"),
    )
    out = base.select("*", F.posexplode_outer("ingredients").alias("pos", "ing"))
    ing = F.col("ing")
    return out.select(
        "medication_id",
        F.coalesce(F.col("pos") + 1, F.lit(0)).cast("int").alias("ingredient_index"),
        "code",
        "form",
        "lot",
        F.coalesce(ing["itemCodeableConcept"]["text"], ing["itemReference"]["display"]).alias("ingredient"),
        ing["strength"]["numerator"]["value"].alias("strength"),
    )


MEDICATION_REQUEST_SCHEMA = fx.resource_schema(
    subject=REFERENCE,
    status="string",
    intent="string",
    medicationCodeableConcept=CODEABLE,
    authoredOn="string",
    dispenseRequest=f"struct<quantity:{QUANTITY},expectedSupplyDuration:{QUANTITY}>",
    dosageInstruction="array<struct<text:string>>",
)


def flatten_medication_request(resources: DataFrame) -> DataFrame:
    """One row per prescription: intent, drug code, authored date, quantity, supply, dosage."""
    p = _parsed(resources, "MedicationRequest", MEDICATION_REQUEST_SCHEMA)
    r = F.col("r")
    return p.select(
        F.col("resource_id").alias("request_id"),
        fx.ref_id(r["subject"]).alias("patient_id"),
        r["status"].alias("status"),
        r["intent"].alias("intent"),
        fx.first_code(r["medicationCodeableConcept"]).alias("medication_code"),
        fx.date_of(r["authoredOn"]).alias("authored"),
        r["dispenseRequest"]["quantity"]["value"].alias("dispense_quantity"),
        r["dispenseRequest"]["expectedSupplyDuration"]["value"].alias("supply_days"),
        fx.first(r["dosageInstruction"])["text"].alias("dosage_text"),
    )


# -- Coverage, InsurancePlan --------------------------------------------------------

COVERAGE_SCHEMA = fx.resource_schema(
    status="string",
    identifier=f"array<{IDENTIFIER}>",
    subscriberId="string",
    beneficiary=REFERENCE,
    payor=f"array<{REFERENCE}>",
    period=PERIOD,
    **{"class": f"array<struct<type:{CODEABLE},value:string,name:string>>"},
    costToBeneficiary=f"array<struct<type:{CODEABLE},valueMoney:{MONEY}>>",
)


def flatten_coverage(resources: DataFrame) -> DataFrame:
    """One row per coverage: member ids, period, payer, first class and copay."""
    p = _parsed(resources, "Coverage", COVERAGE_SCHEMA)
    r = F.col("r")
    cls = fx.first(r["class"])
    return p.select(
        F.col("resource_id").alias("coverage_id"),
        fx.ref_id(r["beneficiary"]).alias("patient_id"),
        r["status"].alias("status"),
        fx.identifier_value(r["identifier"], "MB").alias("member_mbi"),
        r["subscriberId"].alias("subscriber_id"),
        fx.ref_id(fx.first(r["payor"])).alias("payer_id"),
        fx.date_of(r["period"]["start"]).alias("period_start"),
        fx.date_of(r["period"]["end"]).alias("period_end"),
        fx.first_code(cls["type"]).alias("class_type"),
        cls["value"].alias("class_value"),
        fx.money(fx.first(r["costToBeneficiary"])["valueMoney"]).alias("copay"),
    )


INSURANCE_PLAN_SCHEMA = fx.resource_schema(
    name="string",
    status="string",
    type=f"array<{CODEABLE}>",
    period=PERIOD,
    ownedBy=REFERENCE,
)


def flatten_insurance_plan(resources: DataFrame) -> DataFrame:
    """One row per plan: name, status, type, start and owning payer."""
    p = _parsed(resources, "InsurancePlan", INSURANCE_PLAN_SCHEMA)
    r = F.col("r")
    return p.select(
        F.col("resource_id").alias("plan_id"),
        r["name"].alias("name"),
        r["status"].alias("status"),
        fx.first_code(fx.first(r["type"])).alias("plan_type"),
        fx.date_of(r["period"]["start"]).alias("period_start"),
        fx.ref_id(r["ownedBy"]).alias("payer_id"),
    )


# -- Claim ------------------------------------------------------------------------

CLAIM_SCHEMA = fx.resource_schema(
    type=CODEABLE,
    patient=REFERENCE,
    billablePeriod=PERIOD,
    insurer=REFERENCE,
    prescription=REFERENCE,
    insurance=f"array<struct<sequence:int,coverage:{REFERENCE}>>",
    diagnosis=f"array<struct<sequence:int,diagnosisCodeableConcept:{CODEABLE}>>",
    procedure=f"array<struct<sequence:int,procedureCodeableConcept:{CODEABLE}>>",
    item=(
        f"array<struct<sequence:int,productOrService:{CODEABLE},revenue:{CODEABLE},"
        f"servicedPeriod:{PERIOD},servicedDate:string,quantity:{QUANTITY},unitPrice:{MONEY},net:{MONEY},"
        "diagnosisSequence:array<int>>>"
    ),
)


def _lowest_sequence_code(arr, concept: str) -> F.Column:
    ordered = F.transform(
        arr,
        lambda x: F.struct(
            x["sequence"].isNull().alias("blank"), x["sequence"].alias("seq"), fx.first_code(x[concept]).alias("code")
        ),
    )
    return F.array_min(ordered)["code"]


def _claims(resources: DataFrame) -> DataFrame:
    p = _parsed(resources, "Claim", CLAIM_SCHEMA)
    return p.withColumn("claim_type", fx.first_code(F.col("r")["type"]))


def flatten_medical_claim(resources: DataFrame) -> DataFrame:
    """One row per institutional or professional claim with first diagnosis, procedure, coverage."""
    p = _claims(resources).filter(F.col("claim_type").isin(*MEDICAL_CLAIM_TYPES))
    r = F.col("r")
    return p.select(
        F.col("resource_id").alias("claim_id"),
        "claim_type",
        fx.ref_id(r["patient"]).alias("patient_id"),
        fx.date_of(r["billablePeriod"]["start"]).alias("billable_start"),
        fx.date_of(r["billablePeriod"]["end"]).alias("billable_end"),
        fx.ref_id(r["insurer"]).alias("payer_id"),
        _lowest_sequence_code(r["diagnosis"], "diagnosisCodeableConcept").alias("first_diagnosis"),
        _lowest_sequence_code(r["procedure"], "procedureCodeableConcept").alias("first_procedure"),
        fx.ref_id(fx.first(r["insurance"])["coverage"]).alias("coverage_id"),
        fx.count_items(r["item"]).alias("item_count"),
    )


def flatten_medical_claim_line(resources: DataFrame) -> DataFrame:
    """One row per item of a medical claim, with the diagnosis its own pointer names."""
    p = _claims(resources).filter(F.col("claim_type").isin(*MEDICAL_CLAIM_TYPES))
    r = F.col("r")
    items = explode_rows(p, [F.col("resource_id").alias("claim_id"), r["diagnosis"].alias("dx")], r["item"], "it")
    it = F.col("it")
    pointer = fx.first(it["diagnosisSequence"])
    named = fx.first(F.filter("dx", lambda d: d["sequence"] == pointer))
    return items.select(
        "claim_id",
        it["sequence"].cast("int").alias("line_number"),
        fx.first_code(it["productOrService"]).alias("service_code"),
        fx.first_code(it["revenue"]).alias("revenue_code"),
        fx.date_of(F.coalesce(it["servicedPeriod"]["start"], it["servicedDate"])).alias("serviced_start"),
        fx.date_of(F.coalesce(it["servicedPeriod"]["end"], it["servicedDate"])).alias("serviced_end"),
        it["quantity"]["value"].alias("quantity"),
        fx.money(it["unitPrice"]).alias("unit_price"),
        fx.money(it["net"]).alias("net_price"),
        pointer.cast("int").alias("diagnosis_sequence"),
        fx.first_code(named["diagnosisCodeableConcept"]).alias("diagnosis_code"),
    )


def flatten_rx_claim(resources: DataFrame) -> DataFrame:
    """One row per claim that carries a prescription reference."""
    p = _claims(resources)
    r = F.col("r")
    rx = fx.ref_id(r["prescription"])
    return p.filter(rx.isNotNull()).select(
        F.col("resource_id").alias("claim_id"),
        fx.ref_id(r["patient"]).alias("patient_id"),
        rx.alias("prescription_id"),
        fx.date_of(r["billablePeriod"]["start"]).alias("billable_start"),
        fx.ref_id(r["insurer"]).alias("payer_id"),
        fx.count_items(r["item"]).alias("item_count"),
    )


# -- Organization, Location, affiliations, practitioners --------------------------

ORGANIZATION_SCHEMA = fx.resource_schema(
    identifier=f"array<{IDENTIFIER}>",
    type=f"array<{CODEABLE}>",
    name="string",
    address=f"array<{ADDRESS}>",
)


def flatten_practice_payer(resources: DataFrame) -> DataFrame:
    """Organizations with a type, routed to the payer table ('pay') or the practice table."""
    p = _parsed(resources, "Organization", ORGANIZATION_SCHEMA)
    r = F.col("r")
    org_type = fx.first_code(fx.first(r["type"]))
    addr = fx.first(r["address"])
    out = p.select(
        F.col("resource_id").alias("organization_id"),
        F.when(org_type == "pay", F.lit("payer")).otherwise(F.lit("practice")).alias("target"),
        org_type.alias("org_type"),
        r["name"].alias("name"),
        fx.identifier_value(r["identifier"], "TAX").alias("tax_id"),
        addr["city"].alias("city"),
        addr["state"].alias("state"),
    )
    return out.filter(F.col("org_type").isNotNull())


def practices(resources: DataFrame) -> DataFrame:
    """Rows of the practice table."""
    return flatten_practice_payer(resources).filter(F.col("target") == "practice")


def payers(resources: DataFrame) -> DataFrame:
    """Rows of the payer table."""
    return flatten_practice_payer(resources).filter(F.col("target") == "payer")


LOCATION_SCHEMA = fx.resource_schema(
    identifier=f"array<{IDENTIFIER}>",
    name="string",
    status="string",
    telecom=f"array<{CONTACT_POINT}>",
    address=ADDRESS,
    managingOrganization=REFERENCE,
)


def flatten_facility(resources: DataFrame) -> DataFrame:
    """One row per location: name, status, first identifier, phone, city, zip, practice."""
    p = _parsed(resources, "Location", LOCATION_SCHEMA)
    r = F.col("r")
    phone = fx.first(F.filter(r["telecom"], lambda t: t["system"] == "phone"))
    return p.select(
        F.col("resource_id").alias("facility_id"),
        r["name"].alias("name"),
        r["status"].alias("status"),
        fx.first(r["identifier"])["value"].alias("identifier"),
        phone["value"].alias("phone"),
        r["address"]["city"].alias("city"),
        r["address"]["postalCode"].alias("zip"),
        fx.ref_id(r["managingOrganization"]).alias("practice_id"),
    )


AFFILIATION_SCHEMA = fx.resource_schema(
    active="boolean",
    period=PERIOD,
    organization=REFERENCE,
    participatingOrganization=REFERENCE,
)


def flatten_payer_practice(resources: DataFrame) -> DataFrame:
    """One affiliation per practice: the latest updated, then the largest resource id."""
    p = _parsed(resources, "OrganizationAffiliation", AFFILIATION_SCHEMA)
    r = F.col("r")
    rows = p.select(
        fx.ref_id(r["participatingOrganization"]).alias("practice_id"),
        F.struct(
            fx.ref_id(r["organization"]).alias("payer_id"),
            F.col("resource_id").alias("affiliation_id"),
            r["active"].alias("active"),
            fx.date_of(r["period"]["start"]).alias("period_start"),
        ).alias("a"),
        F.struct(F.col("last_updated"), F.col("resource_id")).alias("order"),
    )
    best = rows.groupBy("practice_id").agg(F.max_by("a", "order").alias("a"))
    return best.select("practice_id", "a.payer_id", "a.affiliation_id", "a.active", "a.period_start")


PRACTITIONER_SCHEMA = fx.resource_schema(
    identifier=f"array<{IDENTIFIER}>",
    gender="string",
    qualification=f"array<struct<code:{CODEABLE}>>",
)


def flatten_provider(resources: DataFrame) -> DataFrame:
    """One row per practitioner: NPI, tax id, internal id, gender and qualification; no names."""
    p = _parsed(resources, "Practitioner", PRACTITIONER_SCHEMA)
    r = F.col("r")
    ids = r["identifier"]
    return p.select(
        F.col("resource_id").alias("provider_id"),
        fx.identifier_value(ids, "NPI").alias("npi"),
        fx.identifier_value(ids, "TAX").alias("tax_id"),
        fx.identifier_value(ids, "RI").alias("internal_id"),
        r["gender"].alias("gender"),
        fx.first(r["qualification"])["code"]["text"].alias("qualification"),
    )


ROLE_SCHEMA = fx.resource_schema(
    practitioner=REFERENCE,
    organization=REFERENCE,
    specialty=f"array<{CODEABLE}>",
    period=PERIOD,
)


def flatten_provider_practice(resources: DataFrame) -> DataFrame:
    """One row per practitioner role: practitioner, practice, specialty and start."""
    p = _parsed(resources, "PractitionerRole", ROLE_SCHEMA)
    r = F.col("r")
    return p.select(
        F.col("resource_id").alias("role_id"),
        fx.ref_id(r["practitioner"]).alias("provider_id"),
        fx.ref_id(r["organization"]).alias("practice_id"),
        fx.first_code(fx.first(r["specialty"])).alias("specialty"),
        fx.date_of(r["period"]["start"]).alias("period_start"),
    )


# -- Measures -----------------------------------------------------------------------

MEASURE_POPULATIONS = [
    "initial-population",
    "denominator",
    "denominator-exclusion",
    "denominator-exception",
    "numerator",
    "numerator-exclusion",
]

MEASURE_REPORT_SCHEMA = fx.resource_schema(
    measure="string",
    subject=REFERENCE,
    period=PERIOD,
    group=f"array<struct<population:array<struct<code:{CODEABLE},count:int>>>>",
)


def measure_events(events: DataFrame) -> DataFrame:
    """(patient, practice, measure) of calculation events with the latest event time."""
    calc = events.filter(F.col("event") == "measure.calculated").dropDuplicates(["trace_id"])
    params = calc.select(
        F.try_parse_url("links", F.lit("QUERY"), F.lit("patient")).alias("patient_id"),
        F.try_parse_url("links", F.lit("QUERY"), F.lit("practice")).alias("practice_id"),
        F.try_parse_url("links", F.lit("QUERY"), F.lit("measure")).alias("measure_id"),
        "ts",
    ).filter(F.col("patient_id").isNotNull() & (F.col("patient_id") != ""))
    return params.groupBy("patient_id", "practice_id", "measure_id").agg(F.max("ts").alias("ts"))


def _population_flag(pops, code: str) -> F.Column:
    """True when the population ``code`` has a count above zero; false when absent."""
    return F.coalesce(F.exists(pops, lambda x: (fx.first_code(x["code"]) == code) & (x["count"] > 0)), F.lit(False))


def flatten_measure(events: DataFrame, resources: DataFrame) -> DataFrame:
    """One row per (patient, practice, measure): population flags of the report's first group."""
    keys = measure_events(events)
    p = _parsed(resources, "MeasureReport", MEASURE_REPORT_SCHEMA)
    r = F.col("r")
    pops = fx.first(r["group"])["population"]
    flags = [_population_flag(pops, code).alias(code.replace("-", "_")) for code in MEASURE_POPULATIONS]
    reports = p.select(
        fx.ref_id(r["subject"]).alias("subject_id"),
        r["measure"].alias("measure_url"),
        F.element_at(F.split(r["measure"], ":"), -1).alias("measure_tail"),
        F.col("resource_id").alias("report_id"),
        F.struct(*flags, fx.date_of(r["period"]["start"]).alias("from_date"), fx.date_of(r["period"]["end"]).alias("to_date")).alias("f"),
    )
    joined = keys.join(
        reports,
        (keys["patient_id"] == reports["subject_id"])
        & (keys["measure_id"] == reports["measure_tail"])
        & reports["measure_url"].endswith(F.concat(F.lit(":"), keys["measure_id"])),
        "inner",
    )
    best = joined.groupBy("patient_id", "practice_id", "measure_id").agg(F.min_by("f", "report_id").alias("f"))
    return best.select("patient_id", "practice_id", "measure_id", "f.*")


# -- registry -----------------------------------------------------------------------


@dataclass(frozen=True)
class Table:
    """An analytical table: its builder, the resource type it reads, its key and parent key."""

    name: str
    build: object
    resource_type: str
    key: tuple
    parent: str


ANALYTICAL_TABLES = {
    t.name: t
    for t in [
        Table("patient", flatten_patient, "Patient", ("patient_id", "contact_index"), "patient_id"),
        Table("encounter", flatten_encounter, "Encounter", ("encounter_id",), "encounter_id"),
        Table("observation", flatten_observation, "Observation", ("observation_id", "component_index"), "observation_id"),
        Table("condition", flatten_condition, "Condition", ("condition_id",), "condition_id"),
        Table("procedure", flatten_procedure, "Procedure", ("procedure_id",), "procedure_id"),
        Table("allergy_intolerance", flatten_allergy_intolerance, "AllergyIntolerance", ("allergy_id",), "allergy_id"),
        Table("immunization", flatten_immunization, "Immunization", ("immunization_id",), "immunization_id"),
        Table("medication", flatten_medication, "Medication", ("medication_id", "ingredient_index"), "medication_id"),
        Table("medication_request", flatten_medication_request, "MedicationRequest", ("request_id",), "request_id"),
        Table("coverage", flatten_coverage, "Coverage", ("coverage_id",), "coverage_id"),
        Table("insurance_plan", flatten_insurance_plan, "InsurancePlan", ("plan_id",), "plan_id"),
        Table("medical_claim", flatten_medical_claim, "Claim", ("claim_id",), "claim_id"),
        Table("medical_claim_line", flatten_medical_claim_line, "Claim", ("claim_id", "line_number"), "claim_id"),
        Table("rx_claim", flatten_rx_claim, "Claim", ("claim_id",), "claim_id"),
        Table("practice_payer", flatten_practice_payer, "Organization", ("organization_id",), "organization_id"),
        Table("facility", flatten_facility, "Location", ("facility_id",), "facility_id"),
        Table("provider", flatten_provider, "Practitioner", ("provider_id",), "provider_id"),
        Table("provider_practice", flatten_provider_practice, "PractitionerRole", ("role_id",), "role_id"),
    ]
}
