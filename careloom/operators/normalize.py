"""Resource normalisation before validation and loading.

``complete_race_ethnicity`` fills the race extension of patients; the
``normalize_resources`` view standardises dates, periods, names, gender and
type defaults of resources, one flat row per resource.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careloom.functions import fhir as fx
from careloom.functions.codes import gender_code
from careloom.functions.dates import complete_period, date_part, parse_date
from careloom.functions.fhir import CODEABLE, EXTENSION, PERIOD

UNKNOWN_RACE = "UNK"
MIXED_RACE_TEXT = "mixed"


def complete_race_ethnicity(patients: DataFrame, body: str = "body", key: str = "resource_id") -> DataFrame:
    """Race categories ('UNK' when none) and race text of each patient.

    The text is the extension's own text when non-blank, else the display of
    the single category, else 'mixed' for several categories, else NULL.
    """
    ext = F.from_json(body, f"struct<extension:array<{EXTENSION}>>")["extension"]
    race = fx.first(F.filter(ext, lambda e: e["url"].endswith("us-core-race")))
    cats = F.filter(race["extension"], lambda x: x["url"] == "ombCategory")
    codes = F.transform(cats, lambda x: x["valueCoding"]["code"])
    text = fx.first(F.filter(race["extension"], lambda x: x["url"] == "text"))["valueString"]
    n = F.coalesce(F.size(codes), F.lit(0))
    race_text = (
        F.when(F.trim(text) != "", text)
        .when(n == 1, fx.first(cats)["valueCoding"]["display"])
        .when(n > 1, F.lit(MIXED_RACE_TEXT))
    )
    return patients.select(
        key,
        F.when(n == 0, F.array(F.lit(UNKNOWN_RACE))).otherwise(codes).alias("categories"),
        race_text.alias("race_text"),
    )


_NORMALIZE_SCHEMA = (
    "struct<gender:string,birthDate:string,name:array<struct<family:string,given:array<string>>>,"
    "period:" + PERIOD + ",clinicalStatus:" + CODEABLE + ",type:string,onsetDateTime:string>"
)

# Defaults filled before validation.
DEFAULT_CONDITION_STATUS = "active"
DEFAULT_ORGANIZATION_TYPE = "other"
DEFAULT_ALLERGY_TYPE = "allergy"


def normalize_resources(resources: DataFrame, keys: tuple[str, ...] = ("tenant_id", "resource_id"), body: str = "body") -> DataFrame:
    """One normalised row per resource: gender code, dates, first name parts,
    completed period and filled type defaults.  ``keys`` name a resource."""
    r = F.from_json(body, _NORMALIZE_SCHEMA)
    rows = resources.select(*keys, "resource_type", r.alias("r"))
    name = fx.first(F.col("r.name"))
    start, end = complete_period(date_part(F.col("r.period.start")), date_part(F.col("r.period.end")))
    rtype = F.col("resource_type")
    org_type = fx.first_code(fx.first(F.from_json(F.col("r.type"), f"array<{CODEABLE}>")))
    allergy_type = F.when(F.col("r.type").startswith('"'), F.from_json(F.concat(F.lit("["), F.col("r.type"), F.lit("]")), "array<string>")[0])
    return rows.select(
        *keys,
        "resource_type",
        F.when(F.col("r.gender").isNotNull(), gender_code(F.col("r.gender"))).alias("gender"),
        parse_date(F.col("r.birthDate")).alias("birth_date"),
        F.initcap(F.trim(name["family"])).alias("family_name"),
        F.initcap(F.trim(fx.first(name["given"]))).alias("given_name"),
        start.alias("period_start"),
        end.alias("period_end"),
        F.when(rtype == "Condition", F.coalesce(fx.first_code(F.col("r.clinicalStatus")), F.lit(DEFAULT_CONDITION_STATUS))).alias("clinical_status"),
        F.when(rtype == "Organization", F.coalesce(org_type, F.lit(DEFAULT_ORGANIZATION_TYPE))).alias("organization_type"),
        F.when(rtype == "AllergyIntolerance", F.coalesce(allergy_type, F.lit(DEFAULT_ALLERGY_TYPE))).alias("allergy_type"),
    )
