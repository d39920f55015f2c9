"""Freshness of the change log: line changes per day of edit time, read as a stream.

Deliveries land as Parquet files in arrival order; a change may land months after it was
written and may be delivered many times. The stream keeps, per change ``(line_id, version)``,
a streaming aggregate with no watermark, because no change may be dropped for lateness. Unlike
a streaming ``dropDuplicates``, an aggregate is combined map-side before its shuffle, so even a
change delivered very many times in one micro-batch reaches its state partition as a few rows.

The aggregate also records the earliest and the latest micro-batch time that touched the change
(``current_timestamp()`` is fixed per micro-batch and kept when a batch is replayed), so a change
is new in a batch exactly when the two agree. Each batch writes the per-day counts of its new
changes to a folder named by its batch id: a batch replayed after a failure overwrites its own
folder, and the daily table is the sum over the folders. Offsets and state live under the
checkpoint, so a restarted query resumes where it stopped and never counts a change twice.

Files are append-only: a landed file is read once, whenever it was last modified, and a file that
was rewritten after it was counted stops the job with an error, because its old rows cannot be
taken back. A table that is a single file is read anew when the file is replaced (see
:func:`source_key`).

At scale the state holds one small row per change ever seen: use the RocksDB state store
(``spark.sql.streaming.stateStore.providerClass``) and give the first run enough shuffle
partitions, which fix the number of state partitions for the life of the checkpoint.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructField, StructType
from pyspark.errors import AnalysisException

from dramatis.operators.ingest import delay_micros, is_late

# A backfill may land files of any age; the file source would otherwise skip those older than a week.
MAX_FILE_AGE = "36500d"
# Files read in one micro-batch, so that the first run does not take all history at once.
FILES_PER_TRIGGER = 1000

RESULT_SCHEMA = StructType([
    StructField("day", DateType()),
    StructField("n_changes", LongType()),
    StructField("n_late", LongType()),
    StructField("max_delay_s", LongType()),
])


def daily_change_counts(changes: DataFrame) -> DataFrame:
    """Per UTC day of ``written_at``: changes, late first arrivals and the largest delay.

    ``changes`` must already hold one row per ``(line_id, version)`` (its first arrival).
    Works on a batch or a streaming DataFrame alike.
    """
    return (changes.groupBy(F.to_date("written_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("n_changes"),
                 F.sum(is_late().cast("long")).alias("n_late"),
                 F.max(F.floor(delay_micros() / 1_000_000)).alias("max_delay_s"))
            .select("day", *[F.col(c).cast("bigint") for c in
                             ("n_changes", "n_late", "max_delay_s")]))


def first_arrivals(utterances: DataFrame) -> DataFrame:
    """One row per change; repeated deliveries (identical rows) collapse."""
    return (utterances.select("line_id", "version", "written_at", "ingested_at")
            .dropDuplicates(["line_id", "version"]))


def _file_status(spark: SparkSession, source: str):
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(source)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(path)


def source_key(spark: SparkSession, source: str) -> str:
    """What names the stream's state: the path and, for a single file, its length and age too."""
    status = _file_status(spark, source)
    parts = [source] if status.isDirectory() else [source, status.getLen(), status.getModificationTime()]
    return hashlib.sha1("|".join(map(str, parts)).encode()).hexdigest()[:16]


def _stream_path(spark: SparkSession, source: str) -> tuple[str, str | None]:
    """A file stream reads folders: a single-file table is read as its folder, filtered by name."""
    status = _file_status(spark, source)
    if status.isDirectory():
        return source, None
    return str(status.getPath().getParent().toString()), str(status.getPath().getName())


def read_if_there(reader, path: str) -> DataFrame | None:
    try:
        return reader(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def rewritten_files(spark: SparkSession, folder: str, checkpoint: str) -> list[str]:
    """Up to ten files in ``folder`` that were modified after the stream had counted them."""
    log = read_if_there(spark.read.text, f"{checkpoint}/sources/0")
    if log is None:
        return []
    plain = lambda path: F.regexp_replace(F.url_decode(F.regexp_replace(path, r"\+", "%2B")), "^file:/+", "/")
    counted = (log.filter(F.col("value").startswith("{"))
               .select(F.from_json("value", "path string, timestamp bigint").alias("f"))
               .groupBy(plain(F.col("f.path")).alias("path")).agg(F.max("f.timestamp").alias("counted_at")))
    # Only names and times of the files are read, not their content.
    present = (spark.read.format("binaryFile").load(folder)
               .select(plain(F.col("path")).alias("path"), F.unix_millis("modificationTime").alias("modified_at")))
    changed = present.join(counted, "path").filter("modified_at > counted_at").select("path")
    return [r.path for r in changed.limit(10).collect()]


def read_change_log(spark: SparkSession, source: str, schema: StructType, checkpoint: str,
                    max_files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """The change log as a stream of landed files, for the query that keeps its state in ``checkpoint``."""
    reader = (spark.readStream.schema(schema).option("maxFileAge", MAX_FILE_AGE)
              .option("maxFilesPerTrigger", str(max_files_per_trigger)))
    folder, name = _stream_path(spark, source)
    if name:
        reader = reader.option("pathGlobFilter", name)
    elif changed := rewritten_files(spark, folder, checkpoint):
        raise ValueError(f"files changed after they were counted: {', '.join(changed)}")
    return reader.parquet(folder)


def _change_state(stream: DataFrame) -> DataFrame:
    """Per change: its write and first-arrival times, and the first and last batch that saw it."""
    # Copies agree in every column, so min picks the one value they share.
    return (stream.withColumn("batch_time", F.current_timestamp())
            .groupBy("line_id", "version")
            .agg(F.min("written_at").alias("written_at"),
                 F.min("ingested_at").alias("ingested_at"),
                 F.min("batch_time").alias("first_batch"),
                 F.max("batch_time").alias("last_batch")))


def new_change_counts(batch: DataFrame) -> DataFrame:
    """Per-day counts of the changes that a micro-batch brought, in one partition.

    The counts are shuffled once more, since ``coalesce(1)`` would have a single task finish the
    aggregates of all shuffle partitions and hold the memory of every one of them.
    """
    new = batch.filter(F.col("first_batch") == F.col("last_batch"))
    return daily_change_counts(new).repartition(1)


def _delta_writer(output: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        # One folder per batch id: a replayed batch overwrites exactly its own counts.
        new_change_counts(batch).write.mode("overwrite").parquet(f"{output}/batch={batch_id}")
    return write


def read_daily_arrivals(spark: SparkSession, output: str) -> DataFrame:
    """The daily table: per-batch counts of new changes summed per day."""
    deltas = read_if_there(spark.read.parquet, output)
    if deltas is None:
        return spark.createDataFrame([], RESULT_SCHEMA)
    return (deltas.groupBy("day")
            .agg(F.sum("n_changes").cast("bigint").alias("n_changes"),
                 F.sum("n_late").cast("bigint").alias("n_late"),
                 F.max("max_delay_s").cast("bigint").alias("max_delay_s")))


def daily_arrivals_stream(spark: SparkSession, source: str, schema: StructType,
                          checkpoint: str, output: str,
                          max_files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Run the daily-arrivals stream over ``source`` until it has caught up; return the result.

    ``checkpoint`` holds offsets and state, ``output`` the per-batch counts; both must be on
    storage shared by all nodes. Calling again with the same checkpoint processes only files
    that landed since, so a crash or restart never double counts. Late rows are never dropped.
    """
    stream = (read_change_log(spark, source, schema, checkpoint, max_files_per_trigger)
              .select("line_id", "version", "written_at", "ingested_at"))
    query = (_change_state(stream).writeStream.outputMode("update")
             .foreachBatch(_delta_writer(output))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return read_daily_arrivals(spark, output)
