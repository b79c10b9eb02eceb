"""Stream sources, runs and versioned snapshots shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.utils import AnalysisException

from halfstar.session import attempt_id, literal_rows, new_table
from halfstar.sources.tables import SCHEMAS, table_path

# Files of one micro-batch, so that a first run over a long history is cut up.
MAX_FILES = 1000


def table_stream(spark: SparkSession, base_dir: str, name: str,
                 max_files_per_trigger: int | None = MAX_FILES) -> DataFrame:
    """Files of table ``name`` in ``base_dir``, read as a stream.

    Covers the same files as the batch readers, each picked up once, in arrival
    order; later drops of a table land beside the first under new names.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(table_path(base_dir, name))


def run_until_caught_up(writer: DataStreamWriter, checkpoint: str, *, name: str | None = None) -> None:
    """Run a streaming query over all data available now, then stop.

    The checkpoint keeps offsets and state, so the next run resumes after
    the last committed batch; a run that finds nothing new commits nothing.
    """
    w = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if name:
        w = w.queryName(name)
    query = w.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")


def written_once(batch: DataFrame, folder: str) -> DataFrame:
    """A micro-batch written to a new folder and read back, for steps that use it
    more than once: the stream's own work is then not repeated."""
    path = f"{folder}/batch-{attempt_id()}"
    new_table(batch).parquet(path)
    return batch.sparkSession.read.schema(batch.schema).parquet(path)


class Snapshots:
    """Versions of a table, one per micro-batch, under ``folder``.

    ``write`` stores version ``batch_id`` in a new attempt folder and only
    then records ``(version, path)`` in the log, so readers see only complete
    versions.  A replayed batch writes another attempt of the same version
    (same content) beside the first; nothing is overwritten or removed.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.schema = schema

    def _log(self) -> DataFrame | None:
        try:
            return self.spark.read.schema("version long, path string").parquet(self.folder + "/log")
        except AnalysisException:
            return None

    def _paths(self, before: int | None = None) -> list[tuple[int, str]]:
        """One complete attempt per version: ``(version, path)`` in version order."""
        log = self._log()
        if log is None:
            return []
        if before is not None:
            log = log.where(F.col("version") < before)
        rows = log.groupBy("version").agg(F.max("path").alias("path")).orderBy("version").collect()
        return [(r[0], r[1]) for r in rows]

    def read(self, before: int | None = None) -> DataFrame | None:
        """The newest complete version (older than ``before`` when given)."""
        paths = self._paths(before)
        if not paths:
            return None
        return self.spark.read.schema(self.schema).parquet(paths[-1][1])

    def next_version(self) -> int:
        """A version newer than all others, for tables not written per batch."""
        log = self._log()
        newest = log.agg(F.max("version")).first()[0] if log is not None else None
        return 0 if newest is None else newest + 1

    def read_or_empty(self, before: int | None = None) -> DataFrame:
        df = self.read(before)
        return df if df is not None else literal_rows(self.spark, [], self.schema)

    def read_all(self) -> DataFrame:
        """Every complete version together, each batch's rows once."""
        paths = [p for _, p in self._paths()]
        if not paths:
            return literal_rows(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def write(self, df: DataFrame, batch_id: int) -> None:
        path = f"{self.folder}/v={int(batch_id)}/attempt={attempt_id()}"
        new_table(df).parquet(path)
        literal_rows(self.spark, [(int(batch_id), path)], "version long, path string").coalesce(1) \
            .write.mode("append").parquet(self.folder + "/log")
