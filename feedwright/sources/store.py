"""A folder of target tables, replaced or appended all-or-nothing.

Each write lands in a fresh version folder ``<root>/<table>/<version>`` that no
reader sees yet. Publishing appends one small file to ``<root>/_log`` naming the
versions that make up each table from then on; Spark's file commit makes that
file appear whole or not at all. So a batch that fails its checks is never
visible, several tables are replaced in one step, and a job that stops halfway
leaves the published tables as they were: rerunning it ends in the same state.
Nothing is ever deleted; superseded versions stay until an operator removes them.

The log is read on the driver. It holds one row per table per publish, so its
size grows with the number of loads, not with the data. One writer per store
is assumed.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from feedwright.operators.checkpoints import warehouse_folder

# Session setting that names the shared folder for target tables.
STORE_ROOT_CONF = "feedwright.store.root"

REPLACE, APPEND = "replace", "append"

_LOG_SCHEMA = StructType([
    StructField("seq", LongType(), False),
    StructField("table_name", StringType(), False),
    StructField("action", StringType(), False),
    StructField("paths", ArrayType(StringType(), False), False),
    StructField("published_ms", LongType(), False),
])


def default_store_root(spark: SparkSession) -> str:
    """The store folder named by ``feedwright.store.root``, else one inside the
    session's warehouse folder (``spark.sql.warehouse.dir``)."""
    root = spark.conf.get(STORE_ROOT_CONF, None)
    if root:
        return root.rstrip("/")
    return warehouse_folder(spark) + "/feedwright"


class TableStore:
    """Versioned Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def default(cls, spark: SparkSession, namespace: str | None = None) -> TableStore:
        root = default_store_root(spark)
        return cls(spark, f"{root}/{namespace}" if namespace else root)

    @property
    def _log_path(self) -> str:
        return f"{self.root}/_log"

    def write_version(self, table: str, df: DataFrame, by: Iterable[str] = ()) -> str:
        """Write ``df`` as a new, unpublished version of ``table``; return its folder.

        ``by`` names columns whose values become subfolders.
        """
        path = new_folder(f"{self.root}/{table}")
        df.write.mode("errorifexists").partitionBy(*by).parquet(path)
        return path

    def _log(self) -> list:
        try:
            return self.spark.read.schema(_LOG_SCHEMA).parquet(self._log_path).orderBy("seq").collect()
        except AnalysisException as e:
            if "PATH_NOT_FOUND" in str(e):
                return []
            raise

    def publish(self, changes: Mapping[str, tuple[str, Iterable[str]]]) -> None:
        """Make versions visible: ``{table: (action, [version folders])}`` in one step.

        ``replace`` makes the listed folders the whole table (an empty list
        empties it); ``append`` adds them to what the table holds.
        """
        log = self._log()
        seq = (max(r.seq for r in log) + 1) if log else 1
        now = int(time.time() * 1000)
        rows = [(seq, t, action, list(paths), now) for t, (action, paths) in changes.items()]
        (self.spark.createDataFrame(rows, _LOG_SCHEMA).coalesce(1)
         .write.mode("append").parquet(self._log_path))

    def reset(self, tables: Iterable[str]) -> None:
        """Recreate ``tables`` empty, in the order given, in one publish."""
        self.publish({t: (REPLACE, []) for t in tables})

    def versions(self, table: str) -> list[str] | None:
        """Folders that make up ``table`` now, or None if it was never created."""
        paths: list[str] | None = None
        for r in self._log():
            if r.table_name != table:
                continue
            if r.action == REPLACE:
                paths = list(r.paths)
            else:
                paths = (paths or []) + list(r.paths)
        return paths

    def exists(self, table: str) -> bool:
        return self.versions(table) is not None

    def read(self, table: str, schema: StructType) -> DataFrame:
        """The published rows of ``table`` with ``schema``; empty when it has none."""
        paths = self.versions(table) or []
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)


def new_folder(parent: str, prefix: str = "v") -> str:
    """A folder name under ``parent`` that no earlier run has used."""
    return f"{parent.rstrip('/')}/{prefix}{int(time.time() * 1000)}-{uuid.uuid4().hex[:12]}"


def export_csv(df: DataFrame, parent: str) -> str:
    """Write ``df`` as a header-less CSV folder under ``parent`` and return its path.

    Every export gets a new folder, so the newest one supersedes earlier
    exports without anything being deleted.
    """
    path = new_folder(parent, "export-")
    df.write.mode("errorifexists").option("header", "false").csv(path)
    return path
