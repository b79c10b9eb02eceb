"""Session helpers: the shared work folder and materialised intermediate tables.

Jobs cut long lineages by writing intermediate tables into the shared folder
named by ``spark.checkpoint.dir`` (never a machine-local temporary folder), so
a lost executor only costs the recomputation of its own tasks.  A table is
keyed by its inputs and by the package source, and a complete copy is reused
by later jobs instead of being recomputed.

Writes never overwrite or delete: each goes to a new attempt folder, and a
``_done-<id>`` marker naming it is written after all its files are committed.
Readers follow the marker, so an attempt stopped halfway is never read.
"""

from __future__ import annotations

import hashlib
import json
import os
import tempfile
import uuid
import zipfile
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType
from pyspark.sql.utils import AnalysisException

_MARKER_SCHEMA = "key string, note string"

# Session settings the jobs are designed for: adaptive execution re-plans joins
# from measured sizes (broadcast only below the threshold) and splits skewed
# join partitions, so a hot user or film does not land in one task.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def _package_digest() -> str:
    """Digest of the package source, so code changes never reuse stale tables."""
    root = os.path.dirname(os.path.abspath(__file__))
    h = hashlib.sha1()
    for folder, _dirs, files in sorted(os.walk(root)):
        for name in sorted(files):
            if name.endswith((".py", ".sql")):
                path = os.path.join(folder, name)
                h.update(path[len(root):].encode())
                with open(path, "rb") as fh:
                    h.update(fh.read())
    return h.hexdigest()[:16]


PACKAGE_DIGEST = _package_digest()


def work_root(spark: SparkSession) -> str:
    """The shared folder for this package's tables.

    Read from ``spark.checkpoint.dir``; falls back to the context's checkpoint
    folder when only ``SparkContext.setCheckpointDir`` was called.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:  # sessions without a local SparkContext
            root = None
    if not root:
        raise RuntimeError(
            "halfstar needs a shared folder: set spark.checkpoint.dir "
            "(or call SparkContext.setCheckpointDir) before running jobs")
    return root.rstrip("/") + "/halfstar"


def table_key(*parts: object) -> str:
    """A short stable key for a table built from ``parts``."""
    text = json.dumps([PACKAGE_DIGEST, *parts], sort_keys=True, default=str)
    return hashlib.sha1(text.encode()).hexdigest()[:20]


def literal_rows(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A small table of literal rows, built inside the JVM (no Python worker).

    ``schema`` is a simple DDL list such as ``"q int, value double"``.
    """
    fields = [f.strip().split(" ", 1) for f in schema.split(",")]
    if not rows:
        return spark.range(0).select(*[F.lit(None).cast(t).alias(n) for n, t in fields])
    structs = [F.struct(*[F.lit(v).cast(t).alias(n) for v, (n, t) in zip(row, fields)]) for row in rows]
    return spark.range(1).select(F.inline(F.array(*structs)))


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists, checked through the data source API."""
    try:
        spark.read.schema(_MARKER_SCHEMA).parquet(path)
        return True
    except AnalysisException:
        return False


def new_table(df: DataFrame) -> DataFrameWriter:
    """The writer of a table in a new folder, with denser compression than Spark's default."""
    return df.write.mode("errorifexists").option("compression", "zstd")


def attempt_id() -> str:
    return uuid.uuid4().hex[:12]


# Completed tables never change, so their data folders are remembered per process.
_COMPLETED: dict[str, str] = {}


def completed_path(spark: SparkSession, folder: str) -> str | None:
    """The data folder named by a ``_done-<attempt>`` marker of ``folder``, or None.

    Every write goes to a new attempt folder and its marker, named after the
    attempt, is written last, so a marker only ever names fully committed
    data; a stopped attempt leaves an unmarked folder that readers never see.
    Markers are found from the file listing alone, without running a job.
    """
    if folder in _COMPLETED:
        return _COMPLETED[folder]
    try:
        files = spark.read.schema(_MARKER_SCHEMA).parquet(folder.rstrip("/") + "/_done-*").inputFiles()
    except AnalysisException:
        return None
    names = sorted({f.rstrip("/").split("/")[-2] for f in files if "/_done-" in f})
    if not names:
        return None
    data = folder.rstrip("/") + "/" + names[0][len("_done-"):]
    _COMPLETED[folder] = data
    return data


def is_complete(spark: SparkSession, folder: str) -> bool:
    return completed_path(spark, folder) is not None


def mark_complete(spark: SparkSession, folder: str, note: str, data: str) -> None:
    """Write the marker of attempt folder ``data`` (a direct child of
    ``folder``), after every data file is committed."""
    attempt = data.rstrip("/").split("/")[-1]
    literal_rows(spark, [(data, note)], _MARKER_SCHEMA).coalesce(1) \
        .write.mode("errorifexists").parquet(f"{folder.rstrip('/')}/_done-{attempt}")


def write_table(df: DataFrame, folder: str, *, partition_by: Iterable[str] = (),
                note: str = "") -> str:
    """Write ``df`` as Parquet into a new attempt folder under ``folder`` and
    mark it complete; returns the data folder."""
    data = f"{folder}/data-{attempt_id()}"
    writer = new_table(df)
    cols = list(partition_by)
    if cols:
        writer = writer.partitionBy(*cols)
    writer.parquet(data)
    mark_complete(df.sparkSession, folder, note, data)
    return data


def read_table(spark: SparkSession, folder: str) -> DataFrame:
    data = completed_path(spark, folder)
    if data is None:
        raise FileNotFoundError(f"no complete table at {folder}")
    return spark.read.parquet(data)


def materialize(spark: SparkSession, name: str, key_parts: Iterable[object],
                build: Callable[[], DataFrame]) -> DataFrame:
    """Return the table ``name`` for ``key_parts``, building and writing it once.

    The folder is ``<work root>/<name>/<key>``.  A folder without a marker is
    treated as absent and a new attempt is written beside what is there.
    """
    folder = f"{work_root(spark)}/{name}/{table_key(name, *key_parts)}"
    if not is_complete(spark, folder):
        write_table(build(), folder, note=name)
    return read_table(spark, folder)


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the work root for one run of a job."""
    return f"{work_root(spark)}/{name}/run-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder and read back."""
    folder = fresh_folder(df.sparkSession, name)
    new_table(df).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


# Tables of up to so many rows (about 150 MB in memory) are sent whole to every
# executor, so that joining them moves no row of the larger side.
LOOKUP_ROWS = 4_000_000
TEXT_LOOKUP_ROWS = 1_000_000


def lookup(table: DataFrame) -> DataFrame:
    """``table``, a written one, marked for a broadcast join if it is small enough."""
    texts = any(isinstance(f.dataType, StringType) for f in table.schema.fields)
    return F.broadcast(table) if table.count() <= (TEXT_LOOKUP_ROWS if texts else LOOKUP_ROWS) else table


_SENT: set[str] = set()


def send_code(spark: SparkSession) -> None:
    """Give the executors' Python workers this package, once per application,
    so that Python steps also run where it is not installed."""
    context = spark.sparkContext
    if context.applicationId in _SENT:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="halfstar-code-"), "halfstar-code.zip")
    with zipfile.ZipFile(archive, "w") as out:
        for folder, _, files in os.walk(root):
            for name in files:
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    out.write(path, os.path.join("halfstar", os.path.relpath(path, root)))
    context.addPyFile(archive)
    _SENT.add(context.applicationId)
