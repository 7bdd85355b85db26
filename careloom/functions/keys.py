"""Deterministic surrogate keys.

Ids are a hash over an unambiguous encoding (a JSON array) of the tenant,
the resource type and the natural key, so reruns and replays produce the
same id and distinct keys never collide by concatenation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from careloom.functions._util import col_of


def stable_id(*parts, length: int = 32) -> Column:
    """Hex id of the given parts; NULL parts are encoded, not dropped."""
    cols = [col_of(p).cast("string") if not isinstance(p, (int, float)) else F.lit(str(p)) for p in parts]
    return F.substring(F.sha2(F.to_json(F.array(*cols)), 256), 1, length)


def natural_id(kind: str, *parts, length: int = 32, required=()) -> Column:
    """Id for a resource of ``kind`` from its natural key; NULL when the key is blank.

    ``required`` names parts that must each be non-blank, for keys whose
    other parts (tenant, a literal tag) are always present: an entity with a
    blank NPI or payer id has no id, so nothing refers to it.
    """
    cols = [col_of(p) for p in parts]
    ident = stable_id(F.lit(kind), *cols, length=length)
    key_present = F.coalesce(*[F.when(c.isNotNull() & (F.trim(c.cast("string")) != ""), F.lit(True)) for c in cols])
    for r in required:
        rc = col_of(r)
        key_present = key_present & rc.isNotNull() & (F.trim(rc.cast("string")) != "")
    return F.when(key_present, ident)
