"""Reshaping operators shared by the feeds: numbered slot columns to rows,
per-key sequence numbers, child rows nested under their parent, optional
columns to sequenced structs, flags to codes, risk flags to conditions,
questionnaire answers nested under questions, and distinct dimensions.

Per-parent results are grouped aggregates (``collect_list`` with map-side
partial aggregation) or windows keyed on the parent; slot columns are
unpivoted with array functions inside one projection, with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from careloom.functions._util import explode_rows
from careloom.functions.keys import natural_id
from careloom.functions.text import clean_upper


def unpivot_codes(df: DataFrame, keys: list, columns: list, name: str = "code") -> DataFrame:
    """Numbered code columns to one row per distinct non-blank code of a row.

    Codes are trimmed and upper-cased; ``slot`` is the 1-based position of a
    code's first column.
    """
    codes = F.array(*[clean_upper(c) for c in columns])
    out = df.select(*keys, codes.alias("_codes"), F.posexplode(codes).alias("_pos", name))
    first = F.array_position("_codes", F.col(name)) == F.col("_pos") + 1
    return out.filter(F.col(name).isNotNull() & first).select(*keys, (F.col("_pos") + 1).cast("int").alias("slot"), name)


def sequence_codes(df: DataFrame, parent: list, order: list, code: str = "code") -> DataFrame:
    """Number the distinct codes of each parent 1..n by their smallest ``order`` value.

    Duplicates collapse per parent (never across parents) before the window,
    so the window only sorts the few distinct codes of a parent.
    """
    firsts = df.groupBy(*parent, code).agg(F.min(F.struct(*order)).alias("_o"))
    w = Window.partitionBy(*parent).orderBy("_o", code)
    return firsts.select(*parent, F.row_number().over(w).cast("int").alias("sequence"), code)


def nest_children(children: DataFrame, parent: list, order: list, fields: list, name: str = "children") -> DataFrame:
    """Child rows grouped under their parent key as an array of structs, sorted by ``order``."""
    item = F.struct(F.struct(*order).alias("_o"), F.struct(*fields).alias("_v"))
    grouped = children.groupBy(*parent).agg(F.sort_array(F.collect_list(item)).alias("_items"))
    return grouped.select(*parent, F.transform("_items", lambda x: x["_v"]).alias(name))


def attach_children(parents: DataFrame, key: list, **nested: DataFrame) -> DataFrame:
    """Parents with each pre-aggregated child table (one row per key) joined on; missing children give empty arrays."""
    out = parents
    for name, child in nested.items():
        out = out.join(child, key, "left")
        dtype = child.schema[name].dataType
        out = out.withColumn(name, F.coalesce(F.col(name), F.array().cast(dtype)))
    return out


def link_sequences(lines: DataFrame, line_key: list, codes: DataFrame, parent: list, code_col: str, slot_cols: list) -> DataFrame:
    """For each line, the parent-level sequence numbers of the codes in its slots, in slot order."""
    slots = unpivot_codes(lines, line_key, slot_cols, code_col)
    joined = slots.join(codes, [*parent, code_col]) if set(parent) <= set(line_key) else slots.join(codes, code_col)
    return joined.groupBy(*line_key).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("slot", "sequence"))), lambda x: x["sequence"]).alias("sequences")
    )


def collect_slots(prefix_cols: list, build) -> Column:
    """Optional slot columns to an array of sequenced structs, skipping empty slots.

    ``build(col)`` makes the struct of one slot (or NULL when empty); the
    kept slots are numbered 1..n in column order.
    """
    kept = F.array_compact(F.array(*[build(F.col(c)) for c in prefix_cols]))
    return F.transform(kept, lambda x, i: x.withField("sequence", (i + 1).cast("int")))


def flags_to_codes(flags: dict, true_values=("Y", "1", "T")) -> Column:
    """Array of the codes whose flag column is set: ``flags`` maps column to code.

    Blank, NULL and ``NA`` flags are skipped.
    """
    picks = [F.when(F.upper(F.trim(F.col(c))).isin(*true_values), F.lit(code)) for c, code in flags.items()]
    return F.array_compact(F.array(*picks))


def extract_dimension(df: DataFrame, resource_type: str, tenant: str, key_cols: list, value_cols: list) -> DataFrame:
    """Distinct dimension rows (payers, physicians) with a deterministic id from tenant and key.

    Among rows sharing a key the smallest value tuple is kept, so the result
    is the same however the input is partitioned.
    """
    present = F.lit(False)
    for k in key_cols:
        present = present | F.coalesce(F.trim(F.col(k)) != "", F.lit(False))
    keyed = df.filter(present)
    best = keyed.groupBy(tenant, *key_cols).agg(F.min(F.struct(*value_cols)).alias("_v"))
    rid = natural_id(resource_type, F.col(tenant), *[F.trim(F.col(k)) for k in key_cols])
    return best.select(rid.alias("resource_id"), tenant, *key_cols, *[F.col(f"_v.{c}").alias(c) for c in value_cols])


def union_resources(*frames: DataFrame) -> DataFrame:
    """Resource rows of several types in one table; duplicates are kept."""
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def risk_conditions(df: DataFrame, keys: list, flag_columns: list, version: str, value_set: DataFrame) -> DataFrame:
    """Risk-category flags to coded condition rows.

    Each flag column ``<prefix>_<N>`` set to 1 becomes the code key
    ``<version>-<N>``, which is joined to the code table (``code_key``,
    ``code``, ``display``, ``system``); keys the table lacks keep a NULL
    display.  One row per set flag, unpivoted in one projection.
    """
    cols = F.array(
        *[F.when(F.trim(F.col(c).cast("string")) == "1", F.lit(f"{version}-{c.rsplit('_', 1)[-1]}")) for c in flag_columns]
    )
    flags = explode_rows(df, keys, F.array_compact(cols), "risk_key")
    codes = value_set.select(F.col("code_key").alias("risk_key"), "code", "display", "system")
    return flags.join(codes, "risk_key", "left")


def nest_questionnaire(answers: DataFrame, response_keys: list, item: str, item_order: str, answer: str, answer_order: str) -> DataFrame:
    """Answers nested under their question, questions under one response per key.

    Two grouped levels: answers per (response, question) in ``answer_order``,
    then questions per response in ``item_order``.
    """
    per_item = answers.groupBy(*response_keys, item).agg(
        F.min(item_order).alias("_io"),
        F.transform(F.sort_array(F.collect_list(F.struct(F.col(answer_order).alias("o"), F.col(answer).alias("a")))), lambda x: x["a"]).alias("answers"),
    )
    return per_item.groupBy(*response_keys).agg(
        F.transform(
            F.sort_array(F.collect_list(F.struct(F.col("_io").alias("o"), F.struct(F.col(item).alias("text"), F.col("answers").alias("answer")).alias("i")))),
            lambda x: x["i"],
        ).alias("item")
    )
