"""Monthly sales totals kept current as order lines arrive.

Totals must equal the batch ``monthly_sales`` over the loaded orders: an
exact copy of a line counts once, and every line of an ``order_id`` with
two different versions is excluded -- even when the second version arrives
long after the first was counted.  Late lines simply update their own
month; nothing is dropped for lateness, so key state is kept for good.

The stream is one native streaming aggregation keyed by ``order_id`` (state
in the configured state store, no Python per key).  It keeps the smallest
and largest row version seen for the key and the line's month and amounts;
a key is a single line exactly while both versions are equal.  In update
mode each micro-batch emits the keys it touched, and those rows are written
under ``batch_id=N`` with dynamic partition overwrite, so a replayed batch
after a restart replaces its own output instead of adding to it.

Versions only accumulate, so once a key has shown two versions every later
emission shows them too.  The totals therefore count a key when *all* its
emissions are single-version, which is a plain ``min`` per key that Spark
combines map-side, and then sum the counted lines per month as the batch
report does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fennec.plans.sales import monthly_sales
from fennec.sources.io import read_stream
from fennec.sources.schemas import BIKE_ORDERS

ORDER_COLUMNS = [f.name for f in BIKE_ORDERS.fields]
#: What the monthly totals need of a line.
REPORT_COLUMNS = ["order_date", "order_qty", "revenue", "net_revenue"]


def line_summaries(lines: DataFrame) -> DataFrame:
    """What the per-key state needs of each line, computed natively.

    ``_version`` identifies a whole row: SHA-256 of its canonical JSON (every
    column, NULLs written out, doubles in shortest form), so equal rows have
    equal versions.
    """
    row = F.to_json(F.struct(*[F.col(c) for c in ORDER_COLUMNS]), {"ignoreNullFields": "false"})
    return lines.select("order_id", F.sha2(row, 256).alias("_version"), *REPORT_COLUMNS)


def order_states(lines: DataFrame) -> DataFrame:
    """The per-order state of a stream of raw order lines.

    ``single`` is true while every line seen for the key is the same row;
    the date and amounts are then that row's.
    """
    single = (F.min("_version") == F.max("_version")).alias("single")
    return line_summaries(lines).groupBy("order_id").agg(single, *(F.min(c).alias(c) for c in REPORT_COLUMNS))


def _write_batch(out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("batch_id", F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(out_dir)
        )

    return write


def start_monthly_sales_stream(
    spark: SparkSession,
    source: str,
    states_dir: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    lines = read_stream(spark, source, BIKE_ORDERS, max_files_per_trigger)
    writer = (
        order_states(lines)
        .writeStream.foreachBatch(_write_batch(states_dir))
        .option("checkpointLocation", checkpoint)
        .outputMode("update")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="10 seconds"
    )
    return writer.start()


def monthly_totals(spark: SparkSession, states_dir: str) -> DataFrame:
    """The monthly totals table: counted single-line orders summed per month, as the batch report sums them."""
    emitted = spark.read.parquet(states_dir)
    counted = F.min(F.col("single").cast("int")).alias("_counted")
    per_order = emitted.groupBy("order_id").agg(counted, *(F.min(c).alias(c) for c in REPORT_COLUMNS))
    return monthly_sales(per_order.where(F.col("_counted") == 1))
