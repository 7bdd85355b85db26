"""EHR files as linked resources, one bundle per practice patient."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careloom.functions import builders as b
from careloom.functions import resources as res
from careloom.functions.codes import gender_code, marital_status_code
from careloom.functions.dates import parse_date
from careloom.functions.keys import natural_id, stable_id
from careloom.functions.numbers import to_double, to_int
from careloom.functions.text import clean
from careloom.plans import feeds
from careloom.plans.staged_rows import day, entry, feed_rows, latest_named, measured, person_name, worded

PERSON = ["apuid", "patient_id"]
VISIT = "apuid patient_id encounter_id encounter_date provider_npi "
PAYERS = ["primary", "secondary", "tertiary"]
PAYER_FIELDS = ["insurance_payer_code", "insurance_payor_name", "insurance_subscriber_no", "insurance_start_date"]
CLOCK = r"^([01]?\d|2[0-3]):([0-5]\d)\s*([AaPp][Mm])?$"
CLINICAL_STATUS = "http://terminology.hl7.org/CodeSystem/condition-clinical"


def _id(kind: str, *parts, required=()) -> Column:
    return natural_id(kind, F.col("tenant_id"), *parts, required=required)


def _patient_id() -> Column:
    return _id("Patient", *PERSON)


def _encounter_id() -> Column:
    return _id("Encounter", *PERSON, "encounter_id", required=["encounter_id"])


def _practitioner_id() -> Column:
    return _id("Practitioner", "provider_npi", required=["provider_npi"])


def _location_id() -> Column:
    return _id("Location", "apuid", "facility_id", required=["facility_id"])


def _patient() -> Column:
    return b.reference("Patient", _patient_id())


def _encounter() -> Column:
    return b.reference("Encounter", _encounter_id())


def _practitioner() -> Column:
    return b.reference("Practitioner", _practitioner_id())


def _location() -> tuple:
    return "Location", _location_id(), res.build_location(_location_id(), identifier=F.array(b.identifier("RI", "urn:src:facility", F.col("facility_id"))))


def _rows(df: DataFrame, specs: list, extra: Column | None = None) -> DataFrame:
    return feeds._many_rows(df, "tenant_id", stable_id(F.lit("Bundle"), "tenant_id", *PERSON), specs, extra=extra)


def at_time(date: Column, clock: Column) -> Column:
    """A date with a time of day such as ``14:00`` or ``9:15 AM``; the date alone when the time does not parse."""
    hour, half = F.regexp_extract(clock, CLOCK, 1).try_cast("int"), F.upper(F.regexp_extract(clock, CLOCK, 3))
    hour = F.when(half == "", hour).otherwise(hour % 12 + F.when(half == "PM", 12).otherwise(0))
    text = F.concat(day(date), F.lit("T"), F.lpad(hour.cast("string"), 2, "0"), F.lit(":"), F.regexp_extract(clock, CLOCK, 2), F.lit(":00Z"))
    return F.when(clock.rlike(CLOCK), text).otherwise(day(date))


def patients(staged: DataFrame, named: DataFrame) -> DataFrame:
    """Patient of everyone whom a file or ``named`` (tenant, practice, record number) names, with up to three payers and coverages."""
    c = F.col
    payer_columns = [f"{p}_{f}" for p in PAYERS for f in PAYER_FIELDS]
    columns = "first_name last_name date_of_birth gender race language marital_status address_line_1 city state zip provider_npi".split()
    others = named.select("tenant_id", *PERSON).distinct()
    people = latest_named(staged.unionByName(others, allowMissingColumns=True), PERSON, "demographic", " ".join([*columns, *payer_columns]))
    home = F.struct(b.compact(c("address_line_1")).alias("line"), c("city"), F.upper("state").alias("state"), c("zip").alias("postalCode"))
    patient = res.build_patient(
        _patient_id(), identifier=F.array(b.identifier("MR", "urn:src:mrn", c("patient_id"))), name=person_name("last_name", "first_name"),
        gender=F.when(c("gender").isNotNull(), gender_code("gender")), birthDate=day(parse_date("date_of_birth")),
        address=b.compact(F.when(F.coalesce("address_line_1", "city", "state", "zip").isNotNull(), home)),
        maritalStatus=F.when(c("marital_status").isNotNull(), b.concept("http://terminology.hl7.org/CodeSystem/v3-MaritalStatus", marital_status_code("marital_status"))),
        communication=b.compact(F.when(c("language").isNotNull(), F.struct(F.struct(c("language").alias("text")).alias("language")))),
        extension=b.compact(F.when(c("race").isNotNull(), F.struct(F.lit("urn:src:race").alias("url"), c("race").alias("valueString")))),
        generalPractitioner=b.compact(_practitioner()),
    )
    specs = [("Patient", _patient_id(), patient)]
    for order, name in enumerate(PAYERS, 1):
        code, title, subscriber, start = [c(f"{name}_{f}") for f in PAYER_FIELDS]
        payer_id, coverage_id = _id("Organization", F.lit("payer"), code, required=[code]), _id("Coverage", *PERSON, F.lit(order))
        specs += [
            ("Organization", payer_id, res.build_organization(
                payer_id, identifier=b.compact(b.identifier("RI", feeds.PAYER_SYSTEM, code)), type=F.array(b.concept(feeds.ORG_TYPE_SYSTEM, F.lit("pay"))), name=title)),
            ("Coverage", coverage_id, res.build_coverage(
                coverage_id, identifier=b.compact(b.identifier("SN", "urn:src:sn", subscriber)), status="active", subscriberId=subscriber, beneficiary=_patient(), payor=b.compact(b.reference("Organization", payer_id)),
                period=b.period(parse_date(start), F.lit(None).cast("date")), order=F.lit(order),
            ).withField("kind", F.lit("insurance")), F.coalesce(code, title, subscriber).isNotNull()),
        ]
    return _rows(people, specs)


def practitioners(staged: DataFrame) -> DataFrame:
    """Every practitioner whom a patient's rows name."""
    rows = staged.select("tenant_id", *[clean(c).alias(c) for c in [*PERSON, "provider_npi"]]).distinct()
    body = res.build_practitioner(_practitioner_id(), identifier=F.array(b.identifier("NPI", feeds.NPI_SYSTEM, F.col("provider_npi"))))
    return _rows(rows, [("Practitioner", _practitioner_id(), body)])


def encounters(staged: DataFrame) -> DataFrame:
    """Every encounter that a file names, with its location."""
    columns = "encounter_date provider_npi encounter_start_time encounter_end_time encounter_status encounter_visit_type encounter_reason facility_id"
    rows, c = latest_named(staged, [*PERSON, "encounter_id"], "encounter", columns), F.col
    date = parse_date("encounter_date")
    body = res.build_encounter(
        _encounter_id(), identifier=F.array(b.identifier("VN", "urn:src:encounter", c("encounter_id"))),
        status=F.when(F.upper("encounter_status") == "CHK", "finished").otherwise("unknown"), type=b.compact(worded(None, F.lit(None).cast("string"), c("encounter_visit_type"))),
        reasonCode=b.compact(worded(None, F.lit(None).cast("string"), c("encounter_reason"))), subject=_patient(),
        period=F.when(date.isNotNull(), F.struct(at_time(date, c("encounter_start_time")).alias("start"), at_time(date, c("encounter_end_time")).alias("end"))),
        participant=b.compact(F.when(_practitioner_id().isNotNull(), F.struct(_practitioner().alias("individual")))),
        location=b.compact(F.when(_location_id().isNotNull(), F.struct(b.reference("Location", _location_id()).alias("location")))),
        **{"class": F.struct(F.lit("AMB").alias("code"))},
    )
    return _rows(rows, [("Encounter", _encounter_id(), body), _location()])


def problems(staged: DataFrame) -> DataFrame:
    """One condition per problem."""
    rows, rid, c = feed_rows(staged, "problem", VISIT + "code name onset_date resolved_on status"), _id("Condition", "row_key"), F.col
    status, ended = F.lower("status"), parse_date("resolved_on")
    known = F.when(status.isin("active", "inactive", "resolved"), status).when(ended.isNotNull(), "resolved").otherwise("active")
    return _rows(rows, [("Condition", rid, res.build_condition(
        rid, clinicalStatus=b.concept(CLINICAL_STATUS, known), code=worded(feeds.ICD10, c("code"), c("name")), subject=_patient(), encounter=_encounter(),
        onsetDateTime=day(parse_date("onset_date")), abatementDateTime=day(ended), recordedDate=day(parse_date("encounter_date")), recorder=_practitioner(),
    ))])


def allergies(staged: DataFrame) -> DataFrame:
    """One allergy per row; active unless it says otherwise, confirmed only when verified."""
    columns = "allergy_id allergen_type allergy_description allergy_reaction_text allergy_status allergies_verified"
    rows, rid, c = feed_rows(staged, "allergy", VISIT + columns), _id("AllergyIntolerance", "row_key"), F.col
    none = F.lit(None).cast("string")
    verified = F.when(F.upper("allergies_verified") == "Y", "confirmed").otherwise("unconfirmed")
    reaction = worded(None, none, c("allergy_reaction_text"))
    return _rows(rows, [("AllergyIntolerance", rid, res.build_allergy_intolerance(
        rid, identifier=b.compact(b.identifier("RI", "urn:src:allergy", c("allergy_id"))),
        clinicalStatus=b.concept("http://terminology.hl7.org/CodeSystem/allergyintolerance-clinical", F.coalesce(F.lower("allergy_status"), F.lit("active"))),
        verificationStatus=b.concept("http://terminology.hl7.org/CodeSystem/allergyintolerance-verification", verified), type="allergy",
        category=b.compact(F.lower("allergen_type")), code=worded(None, none, c("allergy_description")), patient=_patient(), encounter=_encounter(),
        recordedDate=day(parse_date("encounter_date")), recorder=_practitioner(),
        reaction=b.compact(F.when(reaction.isNotNull(), F.struct(F.array(reaction).alias("manifestation")))),
    ))])


def orders(staged: DataFrame) -> DataFrame:
    """One observation per order with its results as components; a row without an order number is its own."""
    columns = "order_id order_type order_description order_date result_date attribute_code attribute_name attribute_value attribute_unit"
    rows, c = feed_rows(staged, "order_result", VISIT + columns), F.col
    number = to_double("attribute_value")
    result = F.struct(
        worded(feeds.LOINC, c("attribute_code"), c("attribute_name")).alias("code"), measured(number, c("attribute_unit")).alias("valueQuantity"),
        F.when(number.isNull(), c("attribute_value")).alias("valueString"),
    )
    keys = ["tenant_id", *PERSON, "encounter_id", "order_key"]
    grouped = rows.withColumn("order_key", F.coalesce("order_id", "row_key")).groupBy(*keys).agg(
        *[F.max(x).alias(x) for x in ("order_id", "order_type", "order_description", "provider_npi")],
        F.max(F.coalesce(parse_date("result_date"), parse_date("order_date"))).alias("seen"), F.array_sort(F.collect_list(result)).alias("results"),
    )
    rid = _id("Observation", *keys[1:])
    category = F.when(F.upper("order_type") == "LAB", "laboratory").otherwise(F.lower("order_type"))
    return _rows(grouped, [("Observation", rid, res.build_observation(
        rid, identifier=b.compact(b.identifier("PLAC", "urn:src:order", c("order_id"))), status="final",
        category=b.compact(b.concept("http://terminology.hl7.org/CodeSystem/observation-category", category)),
        code=worded(None, F.lit(None).cast("string"), c("order_description")), subject=_patient(), encounter=_encounter(), effectiveDateTime=day("seen"),
        performer=b.compact(_practitioner()), component=c("results"),
    ))])


def medications(staged: DataFrame) -> DataFrame:
    """Medication and request of every prescription."""
    columns = "medication_code medication_code_system medication_description medication_status prescription_date prescription_end_date quantity days_supply refills take"
    rows, c = feed_rows(staged, "medication", VISIT + columns), F.col
    rid = _id("MedicationRequest", "row_key")
    system = F.when(c("medication_code_system") == "NDC_CODE", feeds.NDC).when(c("medication_code_system") == "RXNORM", "http://www.nlm.nih.gov/research/umls/rxnorm")
    drug = worded(system, c("medication_code"), c("medication_description"))
    drug_id = F.when(drug.isNotNull(), _id("Medication", system, "medication_code", "medication_description"))
    start, end = parse_date("prescription_date"), parse_date("prescription_end_date")
    none = F.lit(None).cast("string")
    request = res.build_medication_request(
        rid, status=F.coalesce(F.lower("medication_status"), F.lit("unknown")), intent="order", medicationReference=b.reference("Medication", drug_id),
        subject=_patient(), encounter=_encounter(), authoredOn=day(start), requester=_practitioner(),
        dosageInstruction=b.compact(F.when(c("take").isNotNull(), F.struct(c("take").alias("text")))),
        dispenseRequest=F.struct(
            b.period(start, end).alias("validityPeriod"), to_int("refills").alias("numberOfRepeatsAllowed"), measured(to_double("quantity"), none).alias("quantity"),
            measured(to_double("days_supply"), F.lit("days")).alias("expectedSupplyDuration"),
        ),
    )
    return _rows(rows, [("MedicationRequest", rid, request), ("Medication", drug_id, res.build_medication(drug_id, code=drug))])


def immunizations(staged: DataFrame) -> DataFrame:
    """One immunization per vaccine given or refused."""
    columns = "cvx_code immunization_description given_date immunization_status immunization_dose lot_number route site"
    rows, rid, c = feed_rows(staged, "immunization", VISIT + columns), _id("Immunization", "row_key"), F.col
    return _rows(rows, [("Immunization", rid, res.build_immunization(
        rid, status=F.when(F.lower("immunization_status") == "refused", "not-done").otherwise("completed"),
        vaccineCode=worded(feeds.CVX, c("cvx_code"), c("immunization_description")), patient=_patient(), encounter=_encounter(),
        occurrenceDateTime=day(F.coalesce(parse_date("given_date"), parse_date("encounter_date"))), lotNumber=c("lot_number"),
        site=b.concept("http://terminology.hl7.org/CodeSystem/v3-ActSite", c("site")), doseQuantity=measured(to_double("immunization_dose"), F.lit(None).cast("string")),
        route=b.concept("http://terminology.hl7.org/CodeSystem/v3-RouteOfAdministration", c("route")),
        performer=b.compact(F.when(_practitioner_id().isNotNull(), F.struct(_practitioner().alias("actor")))),
    ))])


def procedures(staged: DataFrame) -> DataFrame:
    """Procedure of every billed code, with its location and up to four conditions."""
    codes = [f"icd_code_{i}" for i in range(1, 5)]
    rows, c = feed_rows(staged, "procedure_code", VISIT + "cpt_code cpt_code_type service_date facility_id " + " ".join(codes)), F.col
    rid, reasons = _id("Procedure", "row_key"), F.array_distinct(F.array_compact(F.array(*codes)))

    def condition_id(code: Column) -> Column:
        return _id("Condition", "row_key", code)

    def condition(code: Column) -> Column:
        return entry("Condition", condition_id(code), res.build_condition(
            condition_id(code), code=b.concept(feeds.ICD10, code), subject=_patient(), encounter=_encounter()))

    body = res.build_procedure(
        rid, status="completed", code=b.concept(F.when(F.upper("cpt_code_type") == "HCPCS", feeds.HCPCS).otherwise(feeds.CPT), c("cpt_code")),
        subject=_patient(), encounter=_encounter(), performedDateTime=day(F.coalesce(parse_date("service_date"), parse_date("encounter_date"))),
        performer=b.compact(F.when(_practitioner_id().isNotNull(), F.struct(_practitioner().alias("actor")))), location=b.reference("Location", _location_id()),
        reasonReference=F.when(F.size(reasons) > 0, F.transform(reasons, lambda d: b.reference("Condition", condition_id(d)))),
    )
    return _rows(rows, [("Procedure", rid, body), _location()], extra=F.transform(reasons, condition))


def notes(staged: DataFrame) -> DataFrame:
    """One questionnaire response per encounter, note type and category: answers under questions under items."""
    keys = ["tenant_id", *PERSON, "encounter_id", "note_type", "category_id"]
    rows = feed_rows(staged, "note", VISIT + "note_type category_id category_name item_id item_name question_id question answers_id answers")
    said = F.struct(
        F.struct(F.col("item_id").alias("linkId"), F.col("item_name").alias("text")).alias("item"),
        F.struct(F.col("question_id").alias("linkId"), F.col("question").alias("text")).alias("question"), F.col("answers_id"), F.col("answers").alias("answer"),
    )
    grouped = rows.groupBy(*keys).agg(
        F.array_sort(F.collect_set(said)).alias("said"), F.max(parse_date("encounter_date")).alias("written"), *[F.max(x).alias(x) for x in ("provider_npi", "category_name")]
    )

    def question(asked: Column, said: Column) -> Column:
        answers = F.filter(said, lambda s: s["question"].eqNullSafe(asked) & s["answer"].isNotNull())
        given = F.transform(answers, lambda s: F.struct(s["answer"].alias("valueString")))
        return F.struct(asked["linkId"].alias("linkId"), asked["text"].alias("text"), F.when(F.size(answers) > 0, given).alias("answer"))

    def item(x: Column) -> Column:
        said = F.filter("said", lambda s: s["item"].eqNullSafe(x))
        asked = F.array_distinct(F.transform(said, lambda s: s["question"]))
        return F.struct(x["linkId"].alias("linkId"), x["text"].alias("text"), F.transform(asked, lambda q: question(q, said)).alias("item"))

    rid = _id("QuestionnaireResponse", *keys[1:])
    label = F.concat_ws("/", "note_type", "category_id", "category_name")
    return _rows(grouped, [("QuestionnaireResponse", rid, res.build_questionnaire_response(
        rid, identifier=b.identifier("RI", "urn:src:note", label), status="completed", subject=_patient(), encounter=_encounter(), authored=day("written"),
        author=_practitioner(), item=F.transform(F.array_distinct(F.transform("said", lambda s: s["item"])), item),
    ))])


def ehr_resources(staged: DataFrame, named: DataFrame) -> DataFrame:
    """All resources of the staged EHR files, and a patient for everyone in ``named``."""
    built = patients(staged, named)
    for feed in (practitioners, encounters, problems, allergies, orders, medications, immunizations, procedures, notes):
        built = built.unionByName(feed(staged))
    return built
