"""C-CDA documents: coded section entries and the clinical resources built from them.

A document is parsed once with ``from_xml``, against a schema of just the parts
read (record target, author, custodian and each section's template, narrative
and entries).  Its entries become one array in document order, with narrative
references (``#id``) resolved against the section's own text, so neither job
joins or shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careloom.functions import builders as b
from careloom.functions import resources as res
from careloom.functions._util import explode_rows
from careloom.functions.dates import parse_compact_date
from careloom.functions.keys import natural_id, stable_id

_CODE = "struct<_code:string,_codeSystem:string,_nullFlavor:string,originalText:struct<reference:struct<_value:string>>,translation:array<struct<_code:string,_codeSystem:string>>>"
_VALUE = "struct<_value:string,_unit:string,_code:string,_codeSystem:string,_displayName:string,_text:string>"
_ENTRY = f"struct<observation:struct<code:{_CODE},effectiveTime:struct<_value:string>,value:{_VALUE}>>"
_SECTION = f"struct<templateId:struct<_root:string>,text:struct<content:array<struct<_ID:string,_text:string>>>,entry:array<{_ENTRY}>>"
CDA_SCHEMA = (
    "struct<recordTarget:struct<patientRole:struct<id:struct<_extension:string,_root:string>,"
    "patient:struct<name:struct<given:string,family:string>,administrativeGenderCode:struct<_code:string>,birthTime:struct<_value:string>>>>,"
    "author:struct<assignedAuthor:struct<id:struct<_extension:string,_root:string>,assignedPerson:struct<name:struct<given:string,family:string>>>>,"
    "custodian:struct<assignedCustodian:struct<representedCustodianOrganization:struct<name:string>>>,"
    f"component:struct<structuredBody:struct<component:array<struct<section:{_SECTION}>>>>>"
)

# Section templates of the sections read, by the resource they become.
SECTION_RESOURCES = {
    "2.16.840.1.113883.10.20.22.2.5.1": "Condition",
    "2.16.840.1.113883.10.20.22.2.1.1": "MedicationStatement",
    "2.16.840.1.113883.10.20.22.2.6.1": "AllergyIntolerance",
    "2.16.840.1.113883.10.20.22.2.4.1": "Observation",
    "2.16.840.1.113883.10.20.22.2.3.1": "Observation",
    "2.16.840.1.113883.10.20.22.2.2.1": "Immunization",
    "2.16.840.1.113883.10.20.22.2.7.1": "Procedure",
}


def _blank_null(c):
    return F.when(F.trim(c) != "", c)


def _compact_day(c: Column) -> Column:
    return parse_compact_date(F.substring(c, 1, 8))


def _section_entries(component: Column) -> Column:
    """Entries of one section, each with its code, narrative, date and value."""
    section = component["section"]

    def fields(entry: Column) -> Column:
        observation = entry["observation"]
        code, value = observation["code"], observation["value"]
        own, translation = _blank_null(code["_code"]), F.get(code["translation"], F.lit(0))
        target = F.regexp_replace(code["originalText"]["reference"]["_value"], "^#", "")
        return F.struct(
            section["templateId"]["_root"].alias("section_template"),
            F.coalesce(own, translation["_code"]).alias("code"),
            F.when(own.isNotNull(), code["_codeSystem"]).otherwise(translation["_codeSystem"]).alias("code_system"),
            F.get(F.filter(section["text"]["content"], lambda n: n["_ID"] == target), F.lit(0))["_text"].alias("narrative"),
            _compact_day(observation["effectiveTime"]["_value"]).alias("effective"),
            _blank_null(value["_value"]).alias("quantity"),
            _blank_null(value["_unit"]).alias("unit"),
            _blank_null(value["_code"]).alias("value_code"),
            _blank_null(value["_codeSystem"]).alias("value_system"),
            F.coalesce(_blank_null(value["_displayName"]), _blank_null(value["_text"])).alias("value_text"),
        )

    return F.transform(section["entry"], fields)


def _documents(messages: DataFrame) -> DataFrame:
    """One row per C-CDA document: its people, its custodian and all its entries in document order."""
    parsed = messages.filter(F.col("kind") == "ccda").select("file_id", "tenant_id", F.from_xml("body", CDA_SCHEMA, {"valueTag": "_text"}).alias("d"))
    role, author = F.col("d.recordTarget.patientRole"), F.col("d.author.assignedAuthor")
    return parsed.select(
        "file_id",
        "tenant_id",
        role["id"]["_extension"].alias("patient_mrn"),
        role["id"]["_root"].alias("mrn_system"),
        role["patient"].alias("person"),
        _blank_null(author["id"]["_extension"]).alias("author_npi"),
        _blank_null(author["assignedPerson"]["name"]["given"]).alias("author_given"),
        _blank_null(author["assignedPerson"]["name"]["family"]).alias("author_family"),
        _blank_null(F.col("d.custodian.assignedCustodian.representedCustodianOrganization.name")).alias("custodian"),
        F.flatten(F.array_compact(F.transform("d.component.structuredBody.component", _section_entries))).alias("entries"),
    )


def cda_section_entries(messages: DataFrame) -> DataFrame:
    """One row per entry of C-CDA documents in document order, with code, narrative and date."""
    rows = explode_rows(_documents(messages), ["file_id", "tenant_id", "patient_mrn", "author_npi"], F.col("entries"), "e", "position")
    read = [F.col(f"e.{name}") for name in ["section_template", "code", "code_system", "narrative", "effective"]]
    return rows.select("file_id", (F.col("position") + 1).alias("entry_index"), *read, "patient_mrn", "author_npi", "tenant_id")


def _clinical_bodies() -> dict[str, Column]:
    """Resource of each clinical type, from an entry ``e`` and its document's ids."""
    e, rid = F.col("r.e"), F.col("r.resource_id")
    code = b.concept(e["code_system"], e["code"], text=e["narrative"])
    patient, author = b.reference("Patient", F.col("patient_id")), b.reference("Practitioner", F.col("practitioner_id"))
    day = F.date_format(e["effective"], "yyyy-MM-dd")
    number = e["quantity"].try_cast("double")
    return {
        "Condition": res.build_condition(rid, code=code, subject=patient, onsetDateTime=day, recorder=author),
        "MedicationStatement": res.build_medication_statement(
            rid, status="unknown", medicationCodeableConcept=code, subject=patient, effectiveDateTime=day
        ),
        "AllergyIntolerance": res.build_allergy_intolerance(rid, code=code, patient=patient, onsetDateTime=day, recorder=author),
        "Immunization": res.build_immunization(rid, status="completed", vaccineCode=code, patient=patient, occurrenceDateTime=day),
        "Procedure": res.build_procedure(rid, status="completed", code=code, subject=patient, performedDateTime=day),
        "Observation": res.build_observation(
            rid,
            status="final",
            code=code,
            subject=patient,
            effectiveDateTime=day,
            performer=b.compact(author),
            valueQuantity=F.when(number.isNotNull(), F.struct(number.alias("value"), e["unit"].alias("unit"))),
            valueCodeableConcept=b.concept(e["value_system"], e["value_code"], text=e["value_text"]),
            valueString=F.when(e["value_code"].isNull(), F.coalesce(F.when(number.isNull(), e["quantity"]), e["value_text"])),
        ),
    }


def _party_bodies() -> dict[str, Column]:
    """Patient, author and custodian of a document."""
    name, gender = F.col("person.name"), F.col("person.administrativeGenderCode._code")
    return {
        "Patient": res.build_patient(
            F.col("patient_id"),
            identifier=b.compact(b.identifier("MR", F.col("mrn_system"), F.col("patient_mrn"))),
            name=F.array(F.struct(name["family"].alias("family"), b.compact(name["given"]).alias("given"))),
            gender=F.when(gender == "M", "male").when(gender == "F", "female").otherwise("unknown"),
            birthDate=F.date_format(_compact_day(F.col("person.birthTime._value")), "yyyy-MM-dd"),
            managingOrganization=b.reference("Organization", F.col("organization_id")),
        ),
        "Practitioner": res.build_practitioner(
            F.col("practitioner_id"),
            identifier=F.array(b.identifier("NPI", "http://hl7.org/fhir/sid/us-npi", F.col("author_npi"))),
            name=F.array(F.struct(F.col("author_family").alias("family"), F.array("author_given").alias("given"))),
        ),
        "Organization": res.build_organization(F.col("organization_id"), name=F.col("custodian")),
    }


def cda_to_resources(messages: DataFrame) -> DataFrame:
    """Resources of C-CDA documents: the patient, the author where an NPI and a full name are
    given, the custodian, and one clinical resource per coded entry.

    Entries without a code are skipped.  Entries of a document that agree in all that is read
    of them are one resource; those that differ in date, value or narrative stay apart.  The
    same entry in a later document of the patient has the same id.  A patient without a record
    number is a person of their own in each document; a body that is no document gives nothing.
    """
    c = F.col
    full_author = F.when(c("author_given").isNotNull() & c("author_family").isNotNull(), c("author_npi"))
    by_number = natural_id("Patient", c("tenant_id"), c("mrn_system"), c("patient_mrn"), required=["patient_mrn"])
    by_document = F.when(c("person").isNotNull(), stable_id(F.lit("Patient"), c("tenant_id"), c("file_id")))
    docs = _documents(messages).select(
        "*",
        F.coalesce(by_number, by_document).alias("patient_id"),
        natural_id("Practitioner", c("tenant_id"), full_author, required=[full_author]).alias("practitioner_id"),
        natural_id("Organization", c("tenant_id"), c("custodian"), required=["custodian"]).alias("organization_id"),
    )
    of_section = F.create_map(*[F.lit(x) for pair in SECTION_RESOURCES.items() for x in pair])

    def keyed(e: Column) -> Column:
        kind = F.coalesce(of_section[e["section_template"]], F.lit("Observation"))
        content = F.to_json(e.dropFields("section_template"))
        key = stable_id(kind, c("tenant_id"), c("patient_id"), c("practitioner_id"), content)
        return F.struct(key.alias("resource_id"), kind.alias("resource_type"), e.alias("e"))

    coded = F.filter("entries", lambda e: e["code"].isNotNull())
    clinical = docs.withColumn("clinical", F.array_sort(F.transform(coded, keyed)))
    # Equal entries are neighbours in the order of their ids, so the first of each run stays.
    first = F.filter("clinical", lambda r, i: (i == 0) | (r["resource_id"] != F.get(c("clinical"), i - 1)["resource_id"]))
    no_entry = F.lit(None).cast(clinical.schema["clinical"].dataType.elementType["e"].dataType)
    parties = [
        F.when(c(key).isNotNull(), F.struct(c(key).alias("resource_id"), F.lit(kind).alias("resource_type"), no_entry.alias("e")))
        for kind, key in [("Patient", "patient_id"), ("Practitioner", "practitioner_id"), ("Organization", "organization_id")]
    ]
    everything = F.concat(F.array_compact(F.array(*parties)), F.coalesce(first, F.array()))
    rows = explode_rows(clinical, [x for x in clinical.columns if x not in ("entries", "clinical")], everything, "r")
    bodies = {**_party_bodies(), **_clinical_bodies()}
    body = F.coalesce(*[F.when(c("r.resource_type") == kind, b.resource_json(made)) for kind, made in bodies.items()])
    return rows.select("file_id", "r.resource_type", "r.resource_id", body.alias("resource_json"))
