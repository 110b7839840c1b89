"""Reading and staging JSON-lines feeds.

A feed is a set of JSON-lines export files. It reaches Spark either as raw
text files (:func:`read_lines`) or as a line table that an upstream job already
landed, with one row per line: ``line_id``, ``file_name``, ``line_no``,
optionally ``arrived_at``, and the untouched ``payload`` text
(:func:`read_line_table`). :func:`stage` turns either form into staged lines:
the text without its byte-order mark, plus the parsed document, or NULL when
the line is not a valid JSON document.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.functions.json import computed_once, document_from_wrapped, strip_bom, wrapped_parse
from feedwright.sources.store import TableStore

# Names under which the three exports of the receipts model are staged.
USERS, BRANDS, RECEIPTS = "users", "brands", "receipts"
FEEDS = (USERS, BRANDS, RECEIPTS)
# Receipts mailed by a shop's till, in the form of the receipts export.
ERECEIPTS = "ereceipts"

# Line-table file names inside a feed folder, per feed.
LINE_TABLES = {USERS: "user_feed.parquet", BRANDS: "brand_feed.parquet", RECEIPTS: "receipt_feed.parquet",
               ERECEIPTS: "ereceipt_feed.parquet"}

LINE_COLUMNS = ("line_id", "file_name", "line_no", "payload")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read raw JSON-lines files, one row per ``\\n``-terminated line.

    ``file_name`` is the source file's name. Text files carry no line numbers,
    so ``line_id`` is a fresh id per read and ``line_no`` is NULL; land the
    lines as a line table when stable ids are needed.
    """
    return (spark.read.option("lineSep", "\n").text(path)
            .select(F.monotonically_increasing_id().alias("line_id"),
                    F.col("_metadata.file_name").alias("file_name"),
                    F.lit(None).cast("int").alias("line_no"),
                    F.col("value").alias("payload")))


def read_line_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a landed line table (Parquet) of one feed."""
    return spark.read.parquet(path)


def stage(lines: DataFrame, feed: str | None = None) -> DataFrame:
    """Staged lines: the input columns with ``payload`` freed of its byte-order mark,
    plus ``doc`` (the parsed document or NULL) and ``is_valid``.

    ``feed`` adds a literal ``feed`` column in front, naming the export.
    """
    payload = strip_bom(F.col("payload"))
    keep = [F.col(c) for c in lines.columns if c != "payload"]
    cols: list[Column] = ([F.lit(feed).alias("feed")] if feed is not None else []) + keep
    staged = lines.select(*cols, payload.alias("payload"))
    # Parse and document are each computed once per line, so filters on the
    # document cannot be pushed beneath them and repeat the work.
    parsed = computed_once(staged, wrapped_parse(F.col("payload")), "_wrapped")
    with_doc = computed_once(parsed, document_from_wrapped(F.col("payload"), F.col("_wrapped")), "doc")
    return with_doc.select(*staged.columns, "doc").withColumn("is_valid", F.col("doc").isNotNull())


def valid_documents(staged: DataFrame) -> DataFrame:
    """Keep staged lines whose text is a valid JSON document."""
    return staged.filter(F.col("doc").isNotNull())


@dataclass(frozen=True)
class Feeds:
    """The three exports of the receipts model, read from one folder of line tables."""

    spark: SparkSession
    folder: str
    # Tasks to parse each feed in, for feeds that arrive in too few splits; None reads them as they are.
    partitions: int | None = None
    # Folders with staged lines that were written before, by feed.
    landed: Mapping[str, str] = field(default_factory=dict)

    def lines(self, feed: str) -> DataFrame:
        return read_line_table(self.spark, f"{self.folder.rstrip('/')}/{LINE_TABLES[feed]}")

    def staged(self, feed: str) -> DataFrame:
        if feed in self.landed:
            return self.spark.read.parquet(self.landed[feed])
        lines = self.lines(feed)
        return stage(lines.repartition(self.partitions, "line_id") if self.partitions else lines, feed)

    def land(self, store: TableStore, *feeds: str) -> Feeds:
        """These feeds with the staged lines of ``feeds`` written once, so that no later step parses them again."""
        written = {f: store.write_version(f"{f}_lines", self.staged(f)) for f in feeds if f not in self.landed}
        return replace(self, landed={**self.landed, **written})

    def documents(self, feed: str) -> DataFrame:
        """Valid staged lines of one feed, each with its parsed ``doc``."""
        return valid_documents(self.staged(feed))
