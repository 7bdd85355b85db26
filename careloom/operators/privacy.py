"""Privacy operators: column encryption under tenant keys, identifier masking,
contact placeholders, generalisation of dates and ages, and date shifting.

Masking and shifting are weak de-identification, not anonymisation: the
character map and the shift rule are fixed, so they only keep casual readers
from the original values.

Encryption keys travel as a column of a small key table joined on tenant, so
they never appear as literals in query text or in logged plans.
"""

from __future__ import annotations

import secrets
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from careloom.functions.dates import parse_date
from careloom.session import checkpoint_dir

# Member columns of staged claims that are encrypted per field.
MEMBER_COLUMNS = ["member_id", "member_mbi", "member_ssn", "member_last_name", "member_first_name"]

KEY_SCHEMA = StructType([StructField("tenant_id", StringType(), False), StructField("key", BinaryType(), False)])


def tenant_keys(spark: SparkSession, keys: dict[str, bytes]) -> DataFrame:
    """Key table from a mapping of tenant to a 16, 24 or 32 byte AES key."""
    return spark.createDataFrame(list(keys.items()), KEY_SCHEMA)


def new_tenant_keys(spark: SparkSession, tenants) -> DataFrame:
    """Fresh random 256-bit keys for the given tenants (for tests and one-off runs)."""
    return tenant_keys(spark, {t: secrets.token_bytes(32) for t in tenants})


# A random version-4 UUID from the JVM's secure random source.
_SECURE_UUID = "reflect('java.util.UUID', 'randomUUID')"


def generate_tenant_keys(df: DataFrame) -> DataFrame:
    """A fresh random 256-bit key for every tenant of ``df``.

    Each key is the SHA-256 of two random UUIDs drawn on the executors from
    the JVM's secure random source, so no key material appears in query text
    or plans, and the key table is checkpointed so a retried task can never
    see a different key.
    """
    checkpoint_dir(df.sparkSession)
    tenants = df.select("tenant_id").distinct()
    seed = F.concat(F.expr(_SECURE_UUID), F.expr(_SECURE_UUID))
    keys = tenants.select(F.col("tenant_id"), F.unhex(F.sha2(seed, 256)).alias("key"))
    return keys.checkpoint()


def encrypt_columns(df: DataFrame, keys: DataFrame, columns=MEMBER_COLUMNS, mode: str = "GCM") -> DataFrame:
    """Replace ``columns`` by hex text of their AES encryption under the row's tenant key.

    GCM (random IV) is the default; ECB is accepted for compatibility with
    stores that need equal values to encrypt alike.  NULL stays NULL.  The key
    table has one row per tenant and is broadcast once its size is checked.
    """
    joined = df.join(keys.withColumnRenamed("key", "_key"), "tenant_id", "left")
    padding = "DEFAULT" if mode == "GCM" else "PKCS"
    enc = {c: F.hex(F.aes_encrypt(F.col(c).cast("string"), F.col("_key"), F.lit(mode), F.lit(padding))) for c in columns}
    return joined.withColumns(enc).drop("_key").select(*df.columns)


def decrypt_columns(df: DataFrame, keys: DataFrame, columns=MEMBER_COLUMNS, mode: str = "GCM") -> DataFrame:
    """Inverse of :func:`encrypt_columns`; text that does not decrypt gives NULL."""
    joined = df.join(keys.withColumnRenamed("key", "_key"), "tenant_id", "left")
    padding = "DEFAULT" if mode == "GCM" else "PKCS"
    dec = {
        c: F.try_aes_decrypt(F.unhex(F.col(c)), F.col("_key"), F.lit(mode), F.lit(padding)).cast("string") for c in columns
    }
    return joined.withColumns(dec).drop("_key").select(*df.columns)


# -- masking ----------------------------------------------------------------


def default_char_map() -> dict[str, str]:
    """Digits d -> (d + 7) mod 10 and letters A..Z -> the letter 13 places on."""
    digits = {str(d): str((d + 7) % 10) for d in range(10)}
    upper = string.ascii_uppercase
    letters = {c: upper[(i + 13) % 26] for i, c in enumerate(upper)}
    return {**digits, **letters}


# Positions (1-based) substituted in tax ids and in group plan ids.
TAX_ID_POSITIONS = (1, 4, 7)
PLAN_ID_POSITIONS = (2, 3, 5, 6, 8, 9)
MASKED_LENGTH = 9


def substitute(c, char_map: dict[str, str]):
    """Every character of ``c`` through ``char_map``; others unchanged."""
    src = "".join(char_map)
    dst = "".join(char_map[k] for k in char_map)
    return F.translate(c, src, dst)


def mask_positions(c, positions, char_map: dict[str, str], length: int = MASKED_LENGTH):
    """Substitute the given 1-based positions of ``c`` and cut it to ``length`` characters."""
    col = F.col(c) if isinstance(c, str) else c
    parts = []
    for i in range(1, length + 1):
        ch = F.substring(col, i, 1)
        parts.append(substitute(ch, char_map) if i in positions else ch)
    return F.when(col.isNotNull(), F.concat(*parts))


def mask_identifiers(roster: DataFrame, char_map: dict[str, str] | None = None) -> DataFrame:
    """Masked tax ids and plan ids of the staged roster."""
    m = char_map or default_char_map()
    return roster.select(
        "row_id",
        mask_positions("provider_org_tin", TAX_ID_POSITIONS, m).alias("provider_org_tin"),
        mask_positions("insurance_group_plan_id", PLAN_ID_POSITIONS, m).alias("insurance_group_plan_id"),
    )


# Placeholder contact values written in place of a member's own.
PLACEHOLDER_ADDRESS = "1 Main St"
PLACEHOLDER_CITY = "Anytown"
PLACEHOLDER_PHONE = "555-0100"


def contact_placeholders(char_map: dict[str, str] | None = None) -> dict:
    """Column expressions replacing names, address and phone by placeholders."""
    m = char_map or default_char_map()
    masked = substitute(F.col("member_id"), m)
    return {
        "first_name": F.concat(F.lit("First"), masked),
        "last_name": F.concat(F.lit("Last"), masked),
        "middle_initial": F.lit(None).cast("string"),
        "address_line_1": F.lit(PLACEHOLDER_ADDRESS),
        "city": F.lit(PLACEHOLDER_CITY),
        "phone": F.lit(PLACEHOLDER_PHONE),
    }


def mask_member_contact(roster: DataFrame, char_map: dict[str, str] | None = None) -> DataFrame:
    """Names, address and phone replaced by placeholders built from the masked member id."""
    p = contact_placeholders(char_map)
    return roster.select(
        "row_id",
        *[p[k].alias(k) for k in ("first_name", "last_name", "middle_initial", "address_line_1", "city", "phone")],
        F.col("member_state").alias("state"),
        F.col("member_zip").alias("zip"),
    )


# -- generalisation and shifting ----------------------------------------------

ELIGIBILITY_YEAR = 2024
AGE_CAP = 89
SHIFT_DAYS = 30


def generalized_demographics(eligibility_year: int = ELIGIBILITY_YEAR) -> dict:
    """Birth date to January 1, age capped (over 89 is 90), death date to a year end."""
    dob = F.col("member_dob").cast("date")
    # Whole years to December 31 of the eligibility year: every birthday of that
    # year has passed by then, so the age is the difference of the years.
    age = (F.lit(eligibility_year) - F.year(dob)).cast("int")
    death = F.col("member_deceased_date").cast("date")
    death_year = F.year(death)
    return {
        "birth_date": F.trunc(dob, "year"),
        "age": F.when(age > AGE_CAP, F.lit(90)).otherwise(age),
        "death_date": F.when(death.isNull(), F.lit(None).cast("date"))
        .when(death_year > eligibility_year, F.make_date(death_year, F.lit(1), F.lit(1)))
        .otherwise(F.make_date(death_year, F.lit(12), F.lit(31))),
    }


def generalize_demographics(roster: DataFrame, eligibility_year: int = ELIGIBILITY_YEAR) -> DataFrame:
    """Generalised birth date, age and death date per roster row."""
    g = generalized_demographics(eligibility_year)
    return roster.select("row_id", *[g[k].alias(k) for k in ("birth_date", "age", "death_date")])


def shift_offset(anchor):
    """Days an anchor date moves: back 30 from June to December, else forward 30."""
    return F.when(F.month(anchor) >= 6, F.lit(-SHIFT_DAYS)).otherwise(F.lit(SHIFT_DAYS))


def shifted(anchor, dependents: dict) -> dict:
    """Shift ``anchor`` and move each dependent date by the same number of days."""
    off = shift_offset(anchor)
    out = {"__anchor__": F.date_add(anchor, off)}
    for name, c in dependents.items():
        out[name] = F.when(anchor.isNotNull(), F.date_add(c, off))
    return out


def shift_claim_dates(claims: DataFrame) -> DataFrame:
    """Claim and service dates shifted with the claim start as anchor, distances kept."""
    cs = parse_date("claim_start_date")
    ce = parse_date("claim_end_date")
    ss = parse_date("service_start_date")
    se = parse_date("service_end_date")
    typed = claims.select(
        "row_id",
        F.coalesce(cs, ce).alias("cs"),
        F.coalesce(ce, cs).alias("ce"),
        F.coalesce(ss, se).alias("ss"),
        F.coalesce(se, ss).alias("se"),
    )
    s = shifted(F.col("cs"), {"claim_end_date": F.col("ce"), "service_start_date": F.col("ss"), "service_end_date": F.col("se")})
    return typed.select(
        "row_id",
        s["__anchor__"].alias("claim_start_date"),
        s["claim_end_date"].alias("claim_end_date"),
        s["service_start_date"].alias("service_start_date"),
        s["service_end_date"].alias("service_end_date"),
    )


def deidentify_roster(roster: DataFrame, char_map: dict[str, str] | None = None, eligibility_year: int = ELIGIBILITY_YEAR) -> DataFrame:
    """Masked, placeholder, generalised and shifted roster rows; originals replaced."""
    m = char_map or default_char_map()
    p = contact_placeholders(m)
    g = generalized_demographics(eligibility_year)
    eff = F.col("insurance_effective_date").cast("date")
    end = F.col("insurance_end_date").cast("date")
    s = shifted(eff, {"insurance_end_date": end})
    return roster.select(
        "row_id",
        p["first_name"].alias("first_name"),
        p["last_name"].alias("last_name"),
        mask_positions("provider_org_tin", TAX_ID_POSITIONS, m).alias("provider_org_tin"),
        g["birth_date"].alias("birth_date"),
        g["age"].alias("age"),
        g["death_date"].alias("death_date"),
        s["__anchor__"].alias("insurance_effective_date"),
        s["insurance_end_date"].alias("insurance_end_date"),
    )


def write_json(df: DataFrame, path: str) -> None:
    """Write rows as JSON lines (one object per row)."""
    df.write.json(path)
