"""JSON column functions: line validity, scalar paths and item lists.

Every function returns a Column built from Spark built-ins, so the work stays
inside whole-stage code generation and never crosses into Python.

A document is parsed once into a ``VARIANT`` by :func:`parse_document`; the
other functions navigate that binary value instead of re-parsing text.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The byte-order mark that export tools put in front of the first line of a file.
BOM = "﻿"

# JSON_VALUE-style scalars longer than this many characters read as NULL.
SCALAR_MAX_CHARS = 4000

# JSON white space that may surround a document on its line.
_JSON_BLANKS = " \t\n\r"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def computed_once(df: DataFrame, value: Column, name: str) -> DataFrame:
    """``df`` plus ``value`` as column ``name``, evaluated exactly once per row.

    The value is produced by a one-row generator. The optimizer never pushes a
    filter beneath a generator's output, so later filters (including the ones
    it infers for an unnest) read the stored value instead of repeating an
    expensive parse or extraction.
    """
    return df.select("*", F.explode(F.array(value)).alias(name))


def strip_bom(text: Column | str) -> Column:
    """Drop one leading byte-order mark, leaving the rest of the line unchanged."""
    t = _col(text)
    return F.when(t.startswith(BOM), F.substring(t, 2, 1 << 30)).otherwise(t)


def wrapped_parse(text: Column | str) -> Column:
    """Parse ``[<text>,<hash of the text>]`` into a VARIANT array, NULL when that is not JSON.

    Wrapping checks in one parse that the line holds exactly one complete value.
    The parser ignores what follows the first complete value, so a stray bracket
    in the line could end the array early; then the hash is not its second element.
    """
    return F.try_parse_json(F.concat(F.lit("["), _col(text), F.lit(","), F.xxhash64(_col(text)).cast("string"), F.lit("]")))


def document_from_wrapped(text: Column | str, wrapped: Column | str) -> Column:
    """The document inside a :func:`wrapped_parse` result, or NULL if the line is not valid."""
    t, w = _col(text), _col(wrapped)
    opens_container = F.btrim(t, F.lit(_JSON_BLANKS)).substr(1, 1).isin("{", "[")
    # A missing element reads as SQL NULL; a JSON null would not.
    single = ((F.try_variant_get(w, "$[1]", "bigint") == F.xxhash64(t))
              & F.try_variant_get(w, "$[2]", "variant").isNull())
    return F.when(opens_container & w.isNotNull() & single, F.try_variant_get(w, "$[0]", "variant"))


def parse_document(text: Column | str) -> Column:
    """The line's JSON document as a VARIANT, or NULL when the line is not valid.

    A line is valid when it is one complete JSON object or array, with only JSON
    white space around it. Scalars, empty lines, cut-off text, single quotes,
    trailing text and objects that repeat a key are not valid. ``text`` should
    already have its byte-order mark removed (see :func:`strip_bom`).
    """
    return document_from_wrapped(text, wrapped_parse(text))


def is_valid_document(text: Column | str) -> Column:
    """True when :func:`parse_document` gives a document, never NULL."""
    return parse_document(text).isNotNull()


def _is_container(doc: Column, path: str) -> Column:
    return (F.try_variant_get(doc, path, "map<string,variant>").isNotNull()
            | F.try_variant_get(doc, path, "array<variant>").isNotNull())


def _scalar_from_text(doc: Column, path: str, text: Column, max_chars: int | None) -> Column:
    # A container reads as its JSON text; only text that looks like one needs
    # the (rarer) container test.
    # The test sits in a branch of its own so that common-subexpression
    # elimination does not hoist it out and run it for every row.
    looks_nested = text.startswith("{") | text.startswith("[")
    checked = F.when(_is_container(doc, path), F.lit(None)).otherwise(text)
    scalar = F.when(looks_nested, checked).otherwise(text)
    if max_chars is not None:
        scalar = F.when(F.length(scalar) <= max_chars, scalar)
    return scalar


def json_scalar(doc: Column | str, path: str, max_chars: int | None = SCALAR_MAX_CHARS) -> Column:
    """The scalar at ``path`` as text, like SQL's ``JSON_VALUE``.

    An absent key, JSON null, an object or an array gives NULL; so does a text
    longer than ``max_chars`` when a limit is given. Keys are case-sensitive;
    write keys that start with ``$`` in brackets: ``$._id['$oid']``.
    """
    d = _col(doc)
    return _scalar_from_text(d, path, F.try_variant_get(d, path, "string"), max_chars)


_PATH_STEP = re.compile(r"\.([A-Za-z_][A-Za-z0-9_]*)|\['([^']*)'\]")


def path_keys(path: str) -> tuple[str, ...]:
    """The object keys along a path such as ``$.a.b`` or ``$._id['$oid']``."""
    if not path.startswith("$"):
        raise ValueError(f"a JSON path starts with $: {path!r}")
    keys, pos = [], 1
    while pos < len(path):
        step = _PATH_STEP.match(path, pos)
        if step is None:
            raise ValueError(f"only object keys are supported in {path!r}")
        keys.append(step.group(1) if step.group(1) is not None else step.group(2))
        pos = step.end()
    if not keys:
        raise ValueError(f"the path names no key: {path!r}")
    return tuple(keys)


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _record_type(tree: dict) -> str:
    fields = [f"{_quoted(k)}:{'string' if sub is None else _record_type(sub)}" for k, sub in tree.items()]
    return "struct<" + ",".join(fields) + ">"


def record_type(paths: Mapping[str, str]) -> tuple[str, dict[str, tuple[str, ...]]]:
    """The struct type (DDL) that reads every path as text, and each name's keys.

    Paths whose keys clash (one path ends where another goes on) are left out
    of the mapping; read those with :func:`json_scalar`.
    """
    tree: dict = {}
    keys_of: dict[str, tuple[str, ...]] = {}
    for name, path in paths.items():
        keys = path_keys(path)
        node, fits = tree, True
        for k in keys[:-1]:
            node = node.setdefault(k, {})
            if node is None:
                fits = False
                break
        if fits and isinstance(node, dict) and not isinstance(node.get(keys[-1], None), dict):
            node[keys[-1]] = None
            keys_of[name] = keys
    return _record_type(tree), keys_of


def json_record(doc: Column | str, paths: Mapping[str, str]) -> Column:
    """The document read as a struct of text fields, one per distinct path, in one pass.

    Use with :func:`scalars_from_record`; reading many fields this way visits
    the document once instead of once per field.
    """
    ddl, keys_of = record_type(paths)
    if not keys_of:
        return F.lit(None)
    return F.try_variant_get(_col(doc), "$", ddl)


def scalars_from_record(doc: Column | str, record: Column | str, paths: Mapping[str, str],
                        max_chars: int | None = SCALAR_MAX_CHARS) -> dict[str, Column]:
    """Per name, the same value as ``json_scalar(doc, path, max_chars)``, taken from
    a :func:`json_record` of the same paths."""
    d, r = _col(doc), _col(record)
    _, keys_of = record_type(paths)
    out = {}
    for name, path in paths.items():
        if name not in keys_of:
            out[name] = json_scalar(d, path, max_chars)
            continue
        text = r
        for k in keys_of[name]:
            text = text.getField(k)
        out[name] = _scalar_from_text(d, path, text, max_chars)
    return out


def json_scalars(doc: Column | str, paths: Mapping[str, str],
                 max_chars: int | None = SCALAR_MAX_CHARS) -> dict[str, Column]:
    """:func:`json_scalar` for many paths at once, reading the document in one pass."""
    return scalars_from_record(doc, json_record(doc, paths), paths, max_chars)


def list_shape(doc: Column | str, path: str) -> Column:
    """Shape of the value at ``path``: absent, empty, object, array or other."""
    d = _col(doc)
    arr = F.try_variant_get(d, path, "array<variant>")
    raw = F.try_variant_get(d, path, "variant")
    return (F.when(raw.isNull() | F.is_variant_null(raw), F.lit("absent"))
            .when(arr.isNotNull() & (F.array_size(arr) == 0), F.lit("empty"))
            .when(arr.isNotNull(), F.lit("array"))
            .when(F.try_variant_get(d, path, "map<string,variant>").isNotNull(), F.lit("object"))
            .otherwise(F.lit("other")))


def json_list(doc: Column | str, path: str) -> Column:
    """The array at ``path`` as ``array<variant>``; a lone object becomes a one-element list.

    Absent keys, JSON null and scalars give NULL, so an unnest drops them.
    """
    d = _col(doc)
    lone = F.try_variant_get(d, path, "map<string,variant>").isNotNull()
    return F.coalesce(F.try_variant_get(d, path, "array<variant>"),
                      F.when(lone, F.array(F.try_variant_get(d, path, "variant"))))


def list_length(doc: Column | str, path: str) -> Column:
    """Number of items :func:`json_list` yields, 0 when it yields none."""
    return F.coalesce(F.array_size(json_list(doc, path)), F.lit(0))
