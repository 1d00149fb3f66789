"""Streams of landed extracts: observations into the keyed history, and marts kept current.

Both read the landed raw table as a file stream with its declared schema and process each
micro-batch with ``foreachBatch``. The checkpoint records consumed files; the target tables are
the only other state. Every batch write is idempotent (keyed rows that are merged on reading, or replacement of the
touched stations' rows), so a batch replayed after a failure changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cirrus.operators.commits import merge_loads, read_loads, write_load
from cirrus.plans import marts, staging
from cirrus.plans.mart_loads import BUCKET, refresh_stations, with_bucket
from cirrus.session import stage_table
from cirrus.sources.tables import RAW_EXTRACTS


def read_landed_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """The landed raw table in ``folder`` as a stream of newly arriving files.

    ``file_glob`` restricts the stream to matching file names, for a folder holding several tables.
    """
    reader = spark.readStream.schema(RAW_EXTRACTS)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _run(stream: DataFrame, fn, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_observations(spark: SparkSession, stream: DataFrame, target: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Feeds each micro-batch of landed rows through the observation typing into the history.

    Late rows are accepted (no cursor, no watermark); per key the most recent copy wins.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        marts.add_observations(staging.current_observations(batch, lineage=True), target, f"batch-{batch_id}")

    return _run(stream, apply, checkpoint, available_now)


def stream_marts(spark: SparkSession, stream: DataFrame, targets: dict[str, str], checkpoint: str,
                 available_now: bool = True, buckets: int = 16) -> StreamingQuery:
    """Keeps the history, daily summary, snapshot, trends and extremes current as extracts land.

    ``targets`` names folders for 'landed', 'history', 'daily_summary', 'daily_snapshot',
    'daily_trends' and 'extreme_days'. Each micro-batch's forecast days are parsed once and
    stored, unfilled, in the landed table; its observations join the history; and the days that it changes
    are summarised again from stored forecast rows (no document is parsed
    again), so after each batch every mart equals its full rebuild. Every table changes in one step, so a stop at any point loses nothing and
    the repeated batch completes the rest.

    The tables are kept in ``buckets`` of stations, of which a batch reads and writes those it touches. Choose enough that one is small; the number is fixed once a
    stream has started. Read the marts with :func:`read_mart`.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        days, load = with_bucket(staging.forecast_days(batch), buckets), f"batch-{batch_id}"
        write_load(days, targets["landed"], load, partition_by=[BUCKET])
        merge_loads(spark, targets["landed"], days.schema, [BUCKET], keep=load)  # this batch may still be repeated, earlier ones are done
        marts.add_observations(staging.current_observations(batch, lineage=True), targets["history"], load)
        touched = stage_table(with_bucket(batch.select(staging.station_code().alias("station_code")), buckets).distinct(), "touched-stations")
        landed, new = (read_loads(spark, targets["landed"], days.schema, loads) for loads in (None, [load]))
        refresh_stations(landed, new, marts.read_merged_history(spark, targets["history"]), touched, targets, f"{targets['landed']}/known_values",
                         buckets)

    return _run(stream, apply, checkpoint, available_now)


def read_mart(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """The given columns of a mart kept by :func:`stream_marts`."""
    return read_loads(spark, path).select(*columns)
