"""Streams over the landed extracts and the API request log: exact record-id deduplication and
hourly request counts by status class."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cirrus.operators.commits import read_loads, visible_loads, write_loads
from cirrus.operators.incremental import upsert
from cirrus.sources.tables import FETCH_LOG

STATUS_COUNTS = "window_start timestamp, status_class string, n long"
MONTH = "window_month"  # slice of the stored counts


def dedup_by_record_id(stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Passes each record id on once, dropping replays, into a Parquet sink.

    The seen ids are kept in the stream's checkpointed state (no watermark: a replay may come
    at any time), so a restart resumes without re-emitting. For very many ids configure the
    RocksDB state store provider on the session.
    """
    writer = (stream.dropDuplicates(["_raw_id"]).writeStream.format("parquet").outputMode("append")
              .option("path", sink).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_request_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """The request log in ``folder`` as a stream of newly arriving files (``file_glob`` filters names)."""
    reader = spark.readStream.schema(FETCH_LOG)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def status_class(status: F.Column) -> F.Column:
    """'2xx', '4xx', '5xx' ... by the hundreds of an HTTP status; 'timeout' when there is none."""
    return F.when(status.isNull(), F.lit("timeout")).otherwise(
        F.concat((F.floor(status / 100)).cast("int").cast("string"), F.lit("xx")))


def hourly_status_counts(stream: DataFrame, target: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Counts requests per UTC hour and status class, late rows included.

    There is no watermark, so no row is ever dropped for lateness; the windows' counts live in
    checkpointed state and every micro-batch upserts the windows it changed into ``target``
    (keyed by window start and class, one slice a month). Read it with :func:`read_status_counts`.
    """
    counts = stream.groupBy(F.window("requested_at", "1 hour").alias("w"), status_class(F.col("http_status")).alias("status_class")).agg(
        F.count(F.lit(1)).alias("n"))
    _merge_days(stream.sparkSession, target)

    def apply(batch: DataFrame, batch_id: int) -> None:
        # The upsert reads the changed windows more than once; without the cache, each reading would aggregate the batch again.
        rows = _with_month(batch.select(F.col("w.start").alias("window_start"), "status_class", "n")).persist()
        upsert(rows, target, ["window_start", "status_class"], MONTH)
        rows.unpersist()

    writer = counts.writeStream.outputMode("update").foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _with_month(rows: DataFrame) -> DataFrame:
    return rows.withColumn(MONTH, F.date_format("window_start", "yyyy-MM"))


def _merge_days(spark: SparkSession, target: str) -> None:
    """Puts the slices of a table that was kept by day, named like 2025-03-09, together by month."""
    days = [name for name in visible_loads(spark, target) if len(name) > len("2025-03")]
    if days:
        write_loads(_with_month(read_loads(spark, target, STATUS_COUNTS, days)), target, MONTH, replaces=days)


def read_status_counts(spark: SparkSession, target: str) -> DataFrame:
    """The requests ``n`` of each hour (``window_start``) and ``status_class`` counted so far."""
    counts = read_loads(spark, target, STATUS_COUNTS)
    return spark.createDataFrame([], STATUS_COUNTS) if counts is None else counts
