"""EHR vital signs: free text to coded numeric components, and vital names to codes.

All parsing is regular-expression work in built-in functions; a row's
components come from one ``inline`` of an array of structs, so no Python
runs per row and nothing is shuffled except the de-duplication of copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careloom.functions._util import explode_rows
from careloom.functions.dates import parse_date
from careloom.functions.keys import stable_id
from careloom.functions.text import squash

# LOINC codes of the vital-sign components written.
SYSTOLIC = "8480-6"
DIASTOLIC = "8462-4"
VITAL_CODES = {
    "WT": "29463-7",
    "HT": "8302-2",
    "BMI": "39156-5",
    "TEMP": "8310-5",
    "PULSE": "8867-4",
    "RR": "9279-1",
    "O2": "2708-6",
    "FLUID": "9108-2",
}

# Codes of vitals that a feed names without a standard code; a blood pressure is a panel.
NAMED_CODES = {
    "weight": VITAL_CODES["WT"],
    "height": VITAL_CODES["HT"],
    "bmi": VITAL_CODES["BMI"],
    "temperature": VITAL_CODES["TEMP"],
    "pulse": VITAL_CODES["PULSE"],
    "respiration": VITAL_CODES["RR"],
    "pulse ox": VITAL_CODES["O2"],
    "fluid intake": VITAL_CODES["FLUID"],
    "blood pressure": "85354-9",
}

LB_TO_KG = 0.45359237
CM_PER_INCH = 2.54
PINT_TO_L = 0.473

NUMBER = r"(\d+(?:\.\d+)?)"


def _num(text: Column, pattern: str, group: int = 1) -> Column:
    return F.when(text.rlike(pattern), F.regexp_extract(text, pattern, group).cast("double"))


def _component(code, value, unit) -> Column:
    return F.struct(F.lit(code).alias("component") if isinstance(code, str) else code.alias("component"), value.alias("value"), unit.alias("unit"))


def vital_components(kind: Column, text: Column) -> Column:
    """Array of (component, value, unit) for one vital value; empty when it has no digits."""
    t = F.lower(F.trim(text))
    first = _num(t, NUMBER)
    first_unit = F.nullif(F.trim(F.regexp_extract(text, NUMBER + r"(?![\d.])\s*([^\d\s,;/][^\s,;]*)", 2)), F.lit(""))

    # Blood pressure: the last n/n pair; first number systolic, second diastolic.
    pairs = F.regexp_extract_all(t, F.lit(r"(\d+(?:\.\d+)?)\s*/\s*(\d+(?:\.\d+)?)"), 0)
    last_pair = F.element_at(pairs, -1)
    sys_v = F.regexp_extract(last_pair, r"^(\d+(?:\.\d+)?)", 1).cast("double")
    dia_v = F.regexp_extract(last_pair, r"/\s*(\d+(?:\.\d+)?)$", 1).cast("double")
    bp = F.when(
        F.size(pairs) > 0,
        F.array(_component(SYSTOLIC, sys_v, F.lit("mm[Hg]")), _component(DIASTOLIC, dia_v, F.lit("mm[Hg]"))),
    )

    # Weight: 'a lbs b oz', kg as written, a bare number in pounds.
    lbs = _num(t, r"(\d+(?:\.\d+)?)\s*(?:lbs?|pounds?)")
    oz = F.coalesce(_num(t, r"(\d+(?:\.\d+)?)\s*oz"), F.lit(0.0))
    kg = _num(t, r"(\d+(?:\.\d+)?)\s*kg")
    weight_kg = F.coalesce(kg, F.bround((F.coalesce(lbs, first) + F.when(lbs.isNotNull(), oz).otherwise(0.0) / 16.0) * LB_TO_KG, 2))
    weight = F.when(first.isNotNull(), F.array(_component(VITAL_CODES["WT"], weight_kg, F.lit("kg"))))

    # Height: 'a ft b in' or a'b", centimetres, a bare number in inches.
    ft = _num(t, r"(\d+(?:\.\d+)?)\s*(?:ft|feet|')")
    inch = F.coalesce(_num(t, r"(\d+(?:\.\d+)?)\s*(?:in|inches|\"|'')"), F.lit(0.0))
    cm = _num(t, r"(\d+(?:\.\d+)?)\s*cm")
    inches = F.when(ft.isNotNull(), ft * 12 + inch).when(cm.isNotNull(), F.bround(cm / CM_PER_INCH, 2)).otherwise(first)
    height = F.when(first.isNotNull(), F.array(_component(VITAL_CODES["HT"], inches, F.lit("in"))))

    # Fluid intake in pints, written as litres.
    fluid = F.when(first.isNotNull(), F.array(_component(VITAL_CODES["FLUID"], F.bround(first * PINT_TO_L, 2), F.lit("L"))))

    code = F.coalesce(F.create_map(*[x for k, v in VITAL_CODES.items() for x in (F.lit(k), F.lit(v))])[kind], kind)
    other = F.when(first.isNotNull(), F.array(_component(code, first, first_unit)))
    out = (
        F.when(t.contains("pint"), fluid)
        .when(kind == "BP", bp)
        .when(kind == "WT", weight)
        .when(kind == "HT", height)
        .otherwise(other)
    )
    return F.coalesce(out, F.array().cast("array<struct<component:string,value:double,unit:string>>"))


def standardize_vitals(vitals: DataFrame) -> DataFrame:
    """One row per vital row and component with a numeric value and unit.

    A vital without a standard code is named after ``vitals_name``, or ``unknown``.
    """
    once = vitals.dropDuplicates(["row_id"])
    kind = F.nullif(F.upper(F.trim("standard_vital")), F.lit(""))
    name = F.lower(F.trim("vitals_name")) if "vitals_name" in vitals.columns else F.lit(None).cast("string")
    codes = F.create_map(*[F.lit(x) for pair in NAMED_CODES.items() for x in pair])
    comps = explode_rows(once.withColumn("_name", F.coalesce(codes[name], F.lit("unknown"))), ["row_id", "_name"], vital_components(kind, F.col("vitals_value")), "c")
    return comps.select("row_id", F.coalesce("c.component", "_name").alias("component"), "c.value", "c.unit")


def landed_vital_observations(rows: DataFrame) -> DataFrame:
    """Components of landed vital rows, with the keys of their patient and encounter.

    Rows without a patient or a vital code give nothing.
    """
    patient = F.concat_ws("-", F.coalesce("external_practice_id", F.lit("")), "external_patient_id")
    told = rows.filter("external_patient_id IS NOT NULL AND vital_code IS NOT NULL").select(
        "file_path", "line_number", F.get(F.split("file_path", "/"), 1).alias("tenant_id"), patient.alias("patient_key"),
        F.concat_ws("-", patient, F.coalesce("date_performed", F.lit(""))).alias("encounter_key"), parse_date("date_performed").alias("performed_date"), "vital_code", "value",
    )
    keys = [c for c in told.columns if c != "value"]
    found = explode_rows(told, keys, vital_components(F.upper(F.trim("vital_code")), F.col("value")), "c")
    component = F.when(F.col("c.component") == SYSTOLIC, "systolic").when(F.col("c.component") == DIASTOLIC, "diastolic").otherwise(F.col("vital_code"))
    return found.select("file_path", "line_number", component.alias("component"), "tenant_id", "patient_key", "encounter_key", "performed_date", "c.value", "c.unit")


def code_vitals_by_name(vitals: DataFrame, value_set: DataFrame) -> DataFrame:
    """Code of each distinct vital name: the first vital code (by code_key) whose display contains it.

    Names are cut at the first '(' and compared without spaces or case.  The
    containment test is an equi-join of the name with every substring of the
    (small, fixed) vital displays, so no nested-loop join is planned; the
    substring table is broadcast once its size is checked.
    """
    names = vitals.select("vitals_name").distinct()
    key = squash(F.substring_index(F.col("vitals_name"), "(", 1))
    names = names.withColumn("name_key", F.when(key != "", key))
    entries = value_set.filter(F.col("category") == "vital").select("code_key", "code", squash("display").alias("d"))
    n = F.length("d")
    subs = entries.select(
        "code_key",
        "code",
        F.explode(
            F.flatten(F.transform(F.sequence(F.lit(1), F.greatest(n, F.lit(1))), lambda i: F.transform(F.sequence(i, F.greatest(n, F.lit(1))), lambda j: F.substring("d", i, j - i + 1))))
        ).alias("piece"),
    ).filter(F.col("piece") != "").distinct()
    matched = names.join(subs, names["name_key"] == subs["piece"], "left")
    best = matched.groupBy("vitals_name").agg(F.min_by("code", "code_key").alias("code"))
    return best.select("vitals_name", "code")


def _quantity(x: Column) -> Column:
    return F.struct(x["value"].alias("value"), x["unit"].alias("unit"))


def vitals_to_observations(vitals: DataFrame, patients: DataFrame) -> DataFrame:
    """Observation resources for matched EHR vital rows: components for blood pressure,
    a single value otherwise; the subject is the patient matched within the practice."""
    comps = standardize_vitals(vitals)
    rows = vitals.dropDuplicates(["row_id"]).join(patients.select("row_id", "patient_resource_id"), "row_id")
    grouped = comps.groupBy("row_id").agg(F.sort_array(F.collect_list(F.struct("component", "value", "unit"))).alias("c"))
    obs = rows.join(grouped, "row_id")
    oid = stable_id(F.lit("Observation"), F.col("tenant_id"), F.col("apuid"), F.col("record_id"), F.col("item_id"))
    quantity = _quantity
    single = F.size("c") == 1
    body = F.struct(
        F.lit("Observation").alias("resourceType"),
        oid.alias("id"),
        F.lit("final").alias("status"),
        F.array(F.struct(F.array(F.struct(F.lit("vital-signs").alias("code"))).alias("coding"))).alias("category"),
        F.struct(F.array(F.struct(F.lit("http://loinc.org").alias("system"), F.when(single, F.get("c", 0)["component"]).otherwise(F.lit("85354-9")).alias("code"))).alias("coding"), F.col("vitals_name").alias("text")).alias("code"),
        F.struct(F.concat(F.lit("Patient/"), F.col("patient_resource_id")).alias("reference")).alias("subject"),
        F.col("modified_date").alias("effectiveDateTime"),
        F.when(single, quantity(F.get("c", 0))).alias("valueQuantity"),
        F.when(~single, F.transform("c", lambda x: F.struct(F.struct(F.array(F.struct(F.lit("http://loinc.org").alias("system"), x["component"].alias("code"))).alias("coding")).alias("code"), quantity(x).alias("valueQuantity")))).alias("component"),
    )
    return obs.select(F.lit("Observation").alias("resource_type"), oid.alias("resource_id"), "row_id", "patient_resource_id", F.to_json(body).alias("resource_json"))
