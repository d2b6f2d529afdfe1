"""Sudden runs of loan requests per channel, found as requests arrive.

A clock hour is a burst if it has far more requests than the channel's hours of the
week before.  The stream drops copies of a request by its id, whose state is kept for
good, so a copy counts once however late it comes.  Each micro-batch then adds its
counts per channel and hour to a table.  Late requests change hours that are long past,
so bursts are not kept as state: each batch finds them anew from the counts, which grow
with time and not with the number of requests.

The counts of batch N stand under ``batch_id=N`` and a repeated batch replaces them, so
nothing counts twice after a stop.  Every hundredth batch also writes the totals up to
itself, so readers need the latest totals and at most a hundred small batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fennec.sources.io import read_stream, write_report
from fennec.sources.schemas import CREDIT_REQUESTS

WEEK = 168
LEAST_REQUESTS, TIMES_USUAL = 3, 3
TOTALS_EVERY = 100
_COUNTS = "channel string, hour_no bigint, requests bigint, kind string, batch_id bigint"


def hourly_counts(spark: SparkSession, folder: str, totals_before: int | None = None) -> DataFrame:
    """Requests per ``channel`` and ``hour_no`` (hours since 1970), from the latest totals (of a batch before ``totals_before``) and the counts since."""
    held = spark.read.schema(_COUNTS).parquet(folder)
    totals = F.col("kind") == "total"
    if totals_before is not None:
        totals &= F.col("batch_id") < totals_before
    latest = held.where(totals).agg(F.coalesce(F.max("batch_id"), F.lit(-1))).first()[0]
    needed = held.where(((F.col("kind") == "total") & (F.col("batch_id") == latest)) | ((F.col("kind") == "new") & (F.col("batch_id") > latest)))
    return needed.groupBy("channel", "hour_no").agg(F.sum("requests").alias("requests"))


def bursts(counts: DataFrame) -> DataFrame:
    """Hours with at least three requests and more than three times the mean of the 168 hours before.

    Hours without requests count as 0.  A channel's first week is not judged.  The
    window holds one row per hour of a channel.
    """
    channel = Window.partitionBy("channel")
    week = channel.orderBy("hour_no").rangeBetween(-WEEK, -1)
    judged = counts.withColumns({"_week": F.coalesce(F.sum("requests").over(week), F.lit(0)), "_first": F.min("hour_no").over(channel)})
    found = judged.where((F.col("hour_no") - F.col("_first") >= WEEK) & (F.col("requests") >= LEAST_REQUESTS) & (F.col("requests") * WEEK > TIMES_USUAL * F.col("_week")))
    return found.select("channel", F.timestamp_seconds(F.col("hour_no") * 3600).alias("hour"), "requests", (F.col("_week") / WEEK).alias("usual"))


def _write_batch(folder: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession

        def save(counts: DataFrame, kind: str) -> None:
            labelled = counts.withColumns({"kind": F.lit(kind), "batch_id": F.lit(batch_id).cast("bigint")})
            labelled.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("kind", "batch_id").parquet(f"{folder}/counts")

        # Few counts are left, so they go to one task, which would otherwise hold the hash table of every partition.
        hour = F.floor(F.unix_seconds("submitted_at") / 3600).alias("hour_no")
        save(batch.groupBy("channel", hour).agg(F.count(F.lit(1)).alias("requests")).repartition(1), "new")
        if batch_id % TOTALS_EVERY == TOTALS_EVERY - 1:
            save(hourly_counts(spark, f"{folder}/counts", totals_before=batch_id).repartition(1), "total")
        write_report(bursts(hourly_counts(spark, f"{folder}/counts")), f"{folder}/bursts")

    return write


def start_request_bursts_stream(
    spark: SparkSession, source: str, folder: str, available_now: bool = True, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Keep the table ``folder/bursts`` up to date; progress is kept beside it, so a restart goes on where it stopped."""
    requests = read_stream(spark, source, CREDIT_REQUESTS, max_files_per_trigger).select("request_id", "channel", "submitted_at")
    distinct = requests.where("submitted_at is not null").dropDuplicates(["request_id"])
    writer = distinct.writeStream.foreachBatch(_write_batch(folder)).option("checkpointLocation", f"{folder}/checkpoint").outputMode("append")
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()
