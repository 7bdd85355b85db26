"""FHIR datatypes as Spark schemas, and Column helpers over parsed resources.

Resources are stored as JSON text.  Each reader parses only the elements it
needs with ``from_json`` and a typed schema, so nothing else is decoded.
References may be written as ``{"reference": "Type/id"}`` or as
``{"id": ..., "type": ...}``; :func:`ref_id` accepts both.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from careloom.functions._util import col_of
from careloom.functions.dates import date_part

# -- datatypes, as DDL ---------------------------------------------------------

CODING = "struct<system:string,code:string,display:string>"
CODEABLE = f"struct<coding:array<{CODING}>,text:string>"
REFERENCE = "struct<reference:string,id:string,type:string,display:string,identifier:struct<system:string,value:string>>"
IDENTIFIER = f"struct<type:{CODEABLE},system:string,value:string>"
PERIOD = "struct<start:string,end:string>"
QUANTITY = "struct<value:double,unit:string,code:string,system:string>"
# Money keeps the JSON number text so it converts to an exact decimal.
MONEY = "struct<value:string,currency:string>"
ADDRESS = "struct<line:array<string>,city:string,state:string,postalCode:string,country:string>"
CONTACT_POINT = "struct<system:string,value:string,use:string>"
HUMAN_NAME = "struct<family:string,given:array<string>,text:string>"
EXTENSION = (
    "struct<url:string,valueString:string,valueCode:string,valueCoding:" + CODING + ","
    "extension:array<struct<url:string,valueString:string,valueCode:string,valueCoding:" + CODING + ">>>"
)


def resource_schema(**elements: str) -> str:
    """DDL of a resource struct holding ``resourceType``, ``id`` and the given elements."""
    fields = {"resourceType": "string", "id": "string", **elements}
    return "struct<" + ",".join(f"`{k}`:{v}" for k, v in fields.items()) + ">"


def parse(body, schema: str) -> Column:
    """Parse resource JSON text with ``schema``; malformed text gives NULL fields."""
    return F.from_json(col_of(body), schema, {"mode": "PERMISSIVE"})


# -- helpers -------------------------------------------------------------------


def ref_id(ref) -> Column:
    """Bare id of a reference: ``id`` when given, else the last part of ``Type/id``."""
    r = col_of(ref)
    text = r["reference"]
    tail = F.element_at(F.split(text, "/"), -1)
    return F.coalesce(F.when(r["id"] != "", r["id"]), F.when(tail != "", tail))


def ref_type(ref) -> Column:
    """Resource type named by a reference: ``type``, else the part before ``/``."""
    r = col_of(ref)
    text = r["reference"]
    head = F.when(F.instr(text, "/") > 0, F.substring_index(text, "/", 1))
    return F.coalesce(r["type"], head)


def first(arr) -> Column:
    """First element of an array, NULL when the array is NULL or empty."""
    return F.get(col_of(arr), 0)


def first_code(concept) -> Column:
    """Code of the first coding of a CodeableConcept."""
    return first(col_of(concept)["coding"])["code"]


def first_coding(concept) -> Column:
    """First coding of a CodeableConcept."""
    return first(col_of(concept)["coding"])


def has_type_code(identifier, code: str) -> Column:
    """True when an Identifier's type has a coding with ``code``."""
    return F.exists(identifier["type"]["coding"], lambda c: c["code"] == code)


def identifier_value(identifiers, type_code: str) -> Column:
    """Value of the first identifier whose type carries ``type_code``."""
    return first(F.filter(col_of(identifiers), lambda i: has_type_code(i, type_code)))["value"]


def date_of(c) -> Column:
    """Calendar date of a FHIR date or dateTime text."""
    return date_part(c)


def money(c) -> Column:
    """A Money value as decimal(18,2)."""
    from careloom.functions.numbers import to_decimal

    return to_decimal(col_of(c)["value"])


def count_items(arr) -> Column:
    """Number of elements of an array, 0 when absent."""
    a = col_of(arr)
    return F.when(a.isNull(), F.lit(0)).otherwise(F.size(a)).cast("int")


def blank_to_null(c) -> Column:
    """Text with blank values as NULL."""
    s = col_of(c)
    return F.when(F.trim(s) != "", s)
