"""Landing fetched API documents in the raw extract table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cirrus.functions.values import utc_date
from cirrus.sources.tables import PAYLOAD_COLUMNS, RAW_EXTRACTS

PAYLOAD_SCHEMA = StructType([StructField(c, StringType()) for c in PAYLOAD_COLUMNS])
PARTITION_COLUMN = "extracted_date"


def land_extracts(docs: DataFrame, target: str, sync_id: int, doc_col: str = "doc",
                  extracted_at: str = "_extracted_at", generation: str = "_generation_id") -> None:
    """Appends fetched documents to the raw table at ``target``, partitioned by UTC extraction date.

    Each document is a JSON object whose top-level keys name payload columns; each value lands
    as its text in the like-named column (absent keys give NULL). Every appended row gets a new
    UUID record id, the load time and ``{"changes": [], "sync_id": ...}`` metadata. Landing
    the same documents twice appends them twice.
    """
    parsed = docs.select(F.from_json(F.col(doc_col), PAYLOAD_SCHEMA).alias("p"), F.col(extracted_at).alias("_extracted_at"),
                         F.col(generation).cast("long").alias("_generation_id"))
    meta = F.to_json(F.struct(F.array().cast("array<string>").alias("changes"), F.lit(sync_id).alias("sync_id")))
    rows = parsed.select(
        F.expr("uuid()").alias("_raw_id"), "_extracted_at", F.current_timestamp().alias("_loaded_at"), meta.alias("_meta"),
        "_generation_id", *[F.col(f"p.{c}").alias(c) for c in PAYLOAD_COLUMNS],
    ).select(*RAW_EXTRACTS.fieldNames())
    rows.withColumn(PARTITION_COLUMN, utc_date("_extracted_at")).write.mode("append").partitionBy(PARTITION_COLUMN).parquet(target)


def read_landed(spark, target: str) -> DataFrame:
    """The landed raw table (declared columns, partition column dropped)."""
    return spark.read.parquet(target).select(*RAW_EXTRACTS.fieldNames())
