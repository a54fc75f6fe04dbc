"""Building blocks shared by the streaming jobs.

* :func:`table_stream` reads a Parquet table as a file stream.
* Keyed tables are kept as an *upsert log*: each micro-batch writes its changed
  rows into its own ``batch_id=N`` folder, replacing that folder if the batch
  is replayed after a failure, so a replay never duplicates rows. The current
  table is the latest row per key (:func:`current_rows`); a row with
  ``_deleted`` set removes its key.
* Append-only outputs (quarantines, answers, side tables) use Spark's file
  sink, which is exactly-once through its own commit log.

All jobs run with ``availableNow``: they process everything that has landed,
commit, and stop; the next run resumes from the checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

BATCH_COLUMN = "batch_id"
DELETED_COLUMN = "_deleted"


def table_stream(spark: SparkSession, tables_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet table ``<tables_dir>/<name>.parquet`` (a file or a folder of files)."""
    base = tables_dir.rstrip("/")
    schema = spark.read.parquet(f"{base}/{name}.parquet").schema
    reader = spark.readStream.schema(schema).option("basePath", base)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{base}/{name}.parque[t]")


def folder_stream(spark: SparkSession, folder: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream every Parquet file landing in ``folder``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def upsert_batch(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function appending a batch's changed rows to the upsert log at ``path``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").parquet(f"{path}/{BATCH_COLUMN}={batch_id}"))
    return write


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def current_rows(spark: SparkSession, path: str, key: Sequence[str]) -> DataFrame:
    """The current table of an upsert log: the latest row per key, deleted keys left out."""
    log = spark.read.parquet(path)
    values = [c for c in log.columns if c not in (*key, BATCH_COLUMN)]
    latest = (log.groupBy(*key)
              .agg(F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("_r"))
              .select(*key, *[F.col(f"_r.{c}").alias(c) for c in values]))
    if DELETED_COLUMN in values:
        latest = latest.where(~F.coalesce(F.col(DELETED_COLUMN), F.lit(False))).drop(DELETED_COLUMN)
    return latest


def run_until_caught_up(writer: DataStreamWriter) -> None:
    """Start a query that processes all available input, then wait for it to stop."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
