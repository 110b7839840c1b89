"""Extract target rows from staged documents.

Extraction has two steps. :func:`raw_fields` reads every field as text (the
scalar at its path); :func:`convert` turns the text into the column types and
counts, per row, the values that were present but did not convert
(``_cast_errors``). Keeping the text until the end lets deduplication compare
the values the export actually sent, and lets audits show what failed.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwright.functions.casts import cast_failed, to_type
from feedwright.functions.json import (
    computed_once,
    json_list,
    json_record,
    json_scalar,
    scalars_from_record,
)
from feedwright.operators.joins import unnest
from feedwright.plans.model import ITEM_LIST_PATH, RECEIPT_ITEMS, RECEIPTS, TableSpec

CAST_ERRORS = "_cast_errors"


def field_text(doc: Column, spec: TableSpec, name: str) -> Column:
    """The text of one field, as the load reads it (cut to ``cut`` characters if declared)."""
    f = spec.field(name)
    text = json_scalar(doc, f.path, spec.max_chars)
    return F.substring(text, 1, f.cut) if f.cut else text


def raw_fields(docs: DataFrame, spec: TableSpec, keep: Sequence[str] = ("line_id",),
               doc: str = "doc", only: Iterable[str] | None = None) -> DataFrame:
    """``keep`` columns plus every field of ``spec`` that has a path, as text; ``only`` names the fields to read.

    The document is read once per row into a struct of all the fields, which
    is then taken apart, instead of walking the document once per field.
    """
    wanted = set(spec.columns if only is None else only)
    fields = [f for f in spec.fields if f.path is not None and f.name in wanted]
    paths = {f.name: f.path for f in fields}
    recorded = computed_once(docs.select(*keep, doc), json_record(F.col(doc), paths), "_record")
    texts = scalars_from_record(F.col(doc), F.col("_record"), paths, spec.max_chars)
    cols = [F.col(k) for k in keep]
    cols += [(F.substring(texts[f.name], 1, f.cut) if f.cut else texts[f.name]).alias(f.name) for f in fields]
    return recorded.select(*cols)


def checked_fields(spec: TableSpec, skip: Iterable[str] = ()) -> list[str]:
    """Typed fields whose failed conversions count as load violations."""
    skipped = set(skip)
    return [f.name for f in spec.typed_fields if f.name not in skipped and f.cast_checked]


def convert(raw: DataFrame, spec: TableSpec, dates: str = "exact", only: Iterable[str] | None = None,
            count_errors: bool = True) -> DataFrame:
    """Convert text fields to their types; add ``_cast_errors`` (failed conversions per row).

    ``only`` limits the conversion to some fields and leaves the others as text.
    """
    names = [f.name for f in spec.typed_fields if f.name in raw.columns]
    if only is not None:
        wanted = set(only)
        names = [n for n in names if n in wanted]
    typed = {n: to_type(F.col(n), spec.field(n).type, dates) for n in names}
    out = [typed[c].alias(c) if c in typed else F.col(c) for c in raw.columns if c != CAST_ERRORS]
    if count_errors:
        errors = [cast_failed(F.col(n), typed[n]).cast("int") for n in names if spec.field(n).cast_checked]
        total = sum(errors[1:], errors[0]) if errors else F.lit(0)
        if CAST_ERRORS in raw.columns:
            total = total + F.col(CAST_ERRORS)
        out.append(total.alias(CAST_ERRORS))
    elif CAST_ERRORS in raw.columns:
        out.append(F.col(CAST_ERRORS))
    return raw.select(*out)


def cast_failure_rows(raw: DataFrame, spec: TableSpec, keep: Sequence[str], dates: str = "exact") -> DataFrame:
    """One row per row and checked field whose text is present but does not convert:
    ``keep`` columns, ``column_name``, ``raw_value``."""
    names = [f.name for f in spec.typed_fields if f.cast_checked]
    # Flags first, in a plain projection (compiled, each path read once);
    # then one generated row per field, filtered.
    flagged = raw.select(*keep, *[F.col(n).alias(f"_r{i}") for i, n in enumerate(names)],
                         *[cast_failed(F.col(n), to_type(F.col(n), spec.field(n).type, dates)).alias(f"_f{i}")
                           for i, n in enumerate(names)])
    entries = F.array(*[F.struct(F.lit(n).alias("column_name"), F.col(f"_r{i}").alias("raw_value"),
                                 F.col(f"_f{i}").alias("_failed"))
                        for i, n in enumerate(names)])
    return (flagged.select(*keep, F.inline(entries)).filter(F.col("_failed"))
            .select(*keep, "column_name", "raw_value"))


def receipt_item_elements(receipt_docs: DataFrame, keep: Sequence[str] = ("line_id",)) -> DataFrame:
    """One row per element of each receipt's item list: ``keep``, ``receipt_oid``,
    ``item_pos`` (0-based) and the element as ``item``.

    A lone object counts as a one-element list; an absent, null or empty list
    or a scalar gives no rows. Elements that are not objects still give a row.
    """
    parents = receipt_docs.select(*keep, field_text(F.col("doc"), RECEIPTS, "receipt_oid").alias("receipt_oid"), "doc")
    # The list is stored once per receipt, so the unnest's own non-empty filter
    # does not repeat the extraction.
    parents = computed_once(parents, json_list(F.col("doc"), ITEM_LIST_PATH), "_items")
    return unnest(parents, F.col("_items"), [*keep, "receipt_oid"])


def receipt_items_raw(receipt_docs: DataFrame, keep: Sequence[str] = ("line_id",)) -> DataFrame:
    """Item rows of all receipt documents with every item field as text."""
    elements = receipt_item_elements(receipt_docs, keep)
    return raw_fields(elements, RECEIPT_ITEMS, keep=[*keep, "receipt_oid", "item_pos"], doc="item")


def receipts_raw(receipt_docs: DataFrame, keep: Sequence[str] = ("line_id",)) -> DataFrame:
    return raw_fields(receipt_docs, RECEIPTS, keep)
