"""An inventory of the fields inside parsed documents, at all depths."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwright.operators.checkpoints import ensure_checkpoint_dir

# Documents that are searched first, to learn how deep they go.
FIRST_LOOK = 200


def _children(path: Column, value: Column) -> Column:
    """Path and value of everything directly inside an object or array; NULL for other values."""
    entries = F.map_entries(F.try_variant_get(value, "$", "map<string,variant>"))
    below = lambda key: F.when(path == "", key).otherwise(F.concat(path, F.lit("."), key))
    return F.coalesce(F.transform(entries, lambda e: F.struct(below(e["key"]).alias("path"), e["value"].alias("value"))),
                      F.transform(F.try_variant_get(value, "$", "array<variant>"),
                                  lambda e: F.struct(F.concat(path, F.lit("[]")).alias("path"), e.alias("value"))))


def _opened(found: Column) -> Column:
    """What ``found`` holds, with objects and arrays replaced by what is directly inside, unless they are empty."""
    inside = F.transform(found, lambda x: F.struct(x.alias("own"), _children(x["path"], x["value"]).alias("more")))
    return F.flatten(F.transform(inside, lambda x: F.when(F.size(x["more"]) > 0, x["more"]).otherwise(F.array(x["own"]))))


def _holds_more(value: Column) -> Column:
    """Whether the value is an object or array with anything in it."""
    return F.coalesce(F.size(_children(F.lit(""), value)) > 0, F.lit(False))


def _type(schema: Column) -> Column:
    """``string``, ``number``, ``boolean``, ``null``, ``object`` or ``array``, from a value's schema."""
    return (F.when(schema == "STRING", "string").when(schema == "BOOLEAN", "boolean").when(schema == "VOID", "null")
            .when(schema.startswith("OBJECT"), "object").when(schema.startswith("ARRAY"), "array").otherwise("number"))


def _counts(docs: DataFrame, doc: str, by: tuple[str, ...], levels: int) -> DataFrame:
    """Values and lines by path and type after opening ``levels`` levels; ``open`` where values hold more."""
    rows = docs.select(*by, F.coalesce(_children(F.lit(""), F.col(doc)), F.array()).alias("found"))
    for _ in range(levels):
        rows = rows.select(*by, F.explode(F.array(_opened(F.col("found")))).alias("found"))
    named = F.transform("found", lambda x: F.struct(x["path"].alias("path"), x["value"].alias("value"), F.schema_of_variant(x["value"]).alias("schema")))
    is_open = lambda x: F.when(x["schema"].startswith("OBJECT") | x["schema"].startswith("ARRAY"), _holds_more(x["value"])).otherwise(False)
    typed = F.transform(named, lambda x: F.struct(x["path"].alias("path"), _type(x["schema"]).alias("type"), is_open(x).alias("open")))
    count = lambda values, lines: lambda x: F.struct(x["path"].alias("path"), x["type"].alias("type"), x["open"].alias("open"), F.lit(values).alias("v"), F.lit(lines).alias("l"))
    counted = F.concat(F.transform("found", count(1, 0)), F.transform(F.array_distinct("found"), count(0, 1)))
    return (rows.select(*by, F.explode(F.array(typed)).alias("found")).select(*by, F.inline(counted)).groupBy(*by, "path", "type", "open")
            .agg(F.sum("v").alias("value_count"), F.sum("l").alias("line_count")))


def field_inventory(docs: DataFrame, doc: str = "doc", by: tuple[str, ...] = ()) -> DataFrame:
    """Every path and type of value in the documents: the ``by`` columns, ``path``, ``type``, ``value_count`` and ``line_count``.

    A path joins keys by dots and has ``[]`` for each array passed. Empty objects and arrays inside
    a document count as values, others only through what they hold. All values of a document stay in its
    row until they are counted, so nothing but the counts is shuffled. A few documents tell how deep to
    look; only where others turn out deeper are all of them read again.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    levels, few = 0, docs.limit(FIRST_LOOK).checkpoint()
    for source in (few, docs):
        while not (found := _counts(source, doc, by, levels).checkpoint()).filter("open").isEmpty():
            levels += 1
    return found.drop("open")
