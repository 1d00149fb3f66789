"""Heat and frost alerts raised from a stream of landed forecasts.

The stream keeps one state row for each station, forecast date and hazard: when the first warning came, the most extreme value forecast and what the
newest forecast says. All of these merge in any order, so late and repeated extracts need no special care. An alert is raised in the micro-batch that
brings its first warning. The state remembers that batch by its time, which a repeated batch shares, so an alert is never raised twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cirrus.functions.values import iso_date
from cirrus.operators.commits import merge_loads, read_loads, write_load
from cirrus.plans import staging

HEAT, FROST = 35, 0  # °C; a forecast at least as hot or as cold warns
KEY = ["station_code", "date", "hazard"]
STATE_SCHEMA = ("station_code string, date date, hazard string, first_warned_at timestamp, last_forecast_at timestamp, peak decimal(4,1), "
                "active boolean, raised boolean, batch long")


def forecast_hazards(extracts: DataFrame) -> DataFrame:
    """Each forecast temperature that matters for a hazard (``hazard``, ``value``), and whether it warns of it (``warns``)."""
    days = staging.forecast_days(extracts).withColumn("date", iso_date("forecast_date")).where("date IS NOT NULL")
    hazards = F.array(F.struct(F.lit("heat").alias("hazard"), F.col("max_temp").alias("value"), (F.col("max_temp") >= HEAT).alias("warns")),
                      F.struct(F.lit("frost").alias("hazard"), F.col("min_temp").alias("value"), (F.col("min_temp") <= FROST).alias("warns")))
    return days.select("station_code", "date", "extracted_at", F.inline(hazards)).where("value IS NOT NULL")


def alert_state(forecasts: DataFrame) -> DataFrame:
    """State of every station, date and hazard; ``raised`` marks those whose first warning is in the current micro-batch."""
    timed = forecasts.withColumn("seen_at", F.current_timestamp())  # the same instant for a whole micro-batch
    state = timed.groupBy(*KEY).agg(
        F.min(F.when(F.col("warns"), F.col("extracted_at"))).alias("first_warned_at"),
        F.min(F.when(F.col("warns"), F.col("seen_at"))).alias("raised_at"),
        F.max("value").alias("highest"), F.min("value").alias("lowest"),
        F.max(F.struct("extracted_at", "warns")).alias("newest"))  # of forecasts extracted together, one that warns counts
    return state.where("first_warned_at IS NOT NULL").select(
        *KEY, "first_warned_at", F.col("newest.extracted_at").alias("last_forecast_at"),
        F.when(F.col("hazard") == "heat", F.col("highest")).otherwise(F.col("lowest")).alias("peak"),
        F.col("newest.warns").alias("active"), (F.col("raised_at") == F.current_timestamp()).alias("raised"))


def stream_alerts(spark: SparkSession, stream: DataFrame, target: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keeps the alert table at ``target`` current as extracts land.

    Each micro-batch adds the states it changed as one load under its own number, so a batch repeated after a crash replaces its rows. Read the table
    with :func:`read_alerts` and :func:`raised_alerts`.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        write_load(batch.withColumn("batch", F.lit(batch_id).cast("long")), target, f"batch-{batch_id}")
        merge_loads(spark, target, STATE_SCHEMA, keep=f"batch-{batch_id}")

    writer = alert_state(forecast_hazards(stream)).writeStream.outputMode("update").foreachBatch(apply).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def read_alerts(spark: SparkSession, target: str) -> DataFrame:
    """The newest state of every alert: when it was first warned of, the peak forecast and whether the newest forecast still warns."""
    values = ["first_warned_at", "last_forecast_at", "peak", "active"]
    states = _states(spark, target).groupBy(*KEY).agg(F.max(F.struct("batch", *values)).alias("newest"))
    return states.select(*KEY, *[f"newest.{c}" for c in values])


def raised_alerts(spark: SparkSession, target: str) -> DataFrame:
    """One row for each alert, as it was when it was raised; what a notifier passes on."""
    return _states(spark, target).where("raised").drop("raised")


def _states(spark: SparkSession, target: str) -> DataFrame:
    states = read_loads(spark, target, STATE_SCHEMA)
    return spark.createDataFrame([], STATE_SCHEMA) if states is None else states
