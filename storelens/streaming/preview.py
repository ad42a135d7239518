"""Live preview of sessions per brand, local day and hour from the session stream.

A watermark on ``started_at`` bounds the state: records later than the allowed
lateness are dropped, and copies of a session are dropped within the watermark
(a copy arriving after that is late itself, since copies share ``started_at``),
so a session never counts twice. Each micro-batch's updated counts are stored
under their batch id, which makes a replayed batch overwrite its own output;
the preview is the last reported value per key.
"""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens import schemas
from storelens.functions.expressions import local_date, local_hour
from storelens.operators.brands import keep_brands
from storelens.operators.sessions import COUNTED_CLASSES
from storelens.session import DEFAULT_TZ, shuffle_partitions

PREVIEW = schemas.make_schema(
    ("brand", schemas.T.StringType(), False),
    ("date", schemas.T.DateType(), False),
    ("hour", schemas.T.IntegerType(), False),
    ("sessions", schemas.T.LongType(), False),
    ("sessions_with_cart_additions", schemas.T.LongType(), False),
    ("batch_id", schemas.T.LongType(), False),
)


def hour_start_offset(tz: str) -> str:
    """Window start offset that aligns UTC hour windows with local hours (fixed-offset zones)."""
    off = ZoneInfo(tz).utcoffset(dt.datetime(2026, 1, 1)) or dt.timedelta()
    minutes = int(off.total_seconds() // 60) % 60
    return f"{minutes} minutes"


def sessions_by_hour_stream(records: DataFrame, brands: DataFrame, lateness: str = "2 hours",
                            tz: str = DEFAULT_TZ) -> DataFrame:
    """Streaming counts per brand and local hour window; ``records`` is a streaming DataFrame."""
    s = keep_brands(records.where(F.col("human_or_bot_session").isin(*COUNTED_CLASSES)), brands)
    s = s.withWatermark("started_at", lateness).dropDuplicatesWithinWatermark(["session_id"])
    w = F.window("started_at", "1 hour", "1 hour", hour_start_offset(tz))
    agg = s.groupBy("brand", w.alias("w")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.coalesce(F.col("added_to_cart"), F.lit(False))).alias("sessions_with_cart_additions"),
    )
    return agg.select(
        "brand",
        local_date(F.col("w.start"), tz).alias("date"),
        local_hour(F.col("w.start"), tz).alias("hour"),
        "sessions",
        "sessions_with_cart_additions",
    )


def run_preview(spark: SparkSession, source: str, brands: DataFrame, output: str, checkpoint: str,
                lateness: str = "2 hours", tz: str = DEFAULT_TZ, files_per_batch: int = 1,
                state_partitions: int | None = None) -> DataFrame:
    """Drain the session files under ``source`` through the preview and return the latest counts per key.

    Files are taken oldest first, ``files_per_batch`` per micro-batch; the
    checkpoint lets a restarted run continue where it stopped.

    The state is kept in ``state_partitions`` parts, by default as many as the session shuffles into. Each
    part is saved after every micro-batch, which takes its time even for a few rows, so choose the number by
    the records of a micro-batch. A restarted run keeps the number that its checkpoint began with.
    """
    records = (
        spark.readStream.schema(schemas.WEB_SESSIONS)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source)
    )
    counts = sessions_by_hour_stream(records, brands, lateness, tz)

    def store(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(
            f"{output}/batch_id={batch_id}"
        )

    stream = (
        counts.writeStream.outputMode("update")
        .foreachBatch(store)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
    )
    with shuffle_partitions(spark, state_partitions):
        q = stream.start()  # a stream keeps the settings that it was started with
    q.awaitTermination()
    return latest_preview(spark, output)


def latest_preview(spark: SparkSession, output: str) -> DataFrame:
    """The last reported counts per (brand, date, hour) over all stored batches."""
    stored = spark.read.schema(PREVIEW).parquet(output)
    last = stored.groupBy("brand", "date", "hour").agg(
        F.max(F.struct("batch_id", "sessions", "sessions_with_cart_additions")).alias("_l")
    )
    return last.select("brand", "date", "hour", F.col("_l.sessions").alias("sessions"),
                       F.col("_l.sessions_with_cart_additions").alias("sessions_with_cart_additions"))
