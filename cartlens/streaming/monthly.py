"""Monthly abandonment and revenue kept current from a stream of cart rows.

The running state is a streaming aggregation per UTC month of cart_date,
stored in the query's checkpoint, so a restart resumes from it and counts no
row twice. There is no watermark: a row loaded long after its cart_date
still updates its month. Each micro-batch emits the months it changed
(update mode); they are written under ``epoch=<batch id>``, replacing that
folder if the batch is replayed, and the current figures are the latest
emitted values per month.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartlens.functions.calendar import utc_month
from cartlens.functions.numeric import money, pct
from cartlens.schema import CARTS


def cart_stream(spark: SparkSession, source_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Cart rows arriving as Parquet files in ``source_dir``, oldest file first."""
    return (
        spark.readStream.schema(CARTS)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", False)
        .parquet(source_dir)
    )


def monthly_abandonment_state(carts: DataFrame) -> DataFrame:
    """Running rows and flag sum per month (batch or stream)."""
    return carts.groupBy(utc_month(F.col("cart_date")).alias("month")).agg(
        F.count(F.lit(1)).alias("total_carts"), F.sum("abandoned").alias("abandoned_carts")
    )


def monthly_revenue_state(carts: DataFrame) -> DataFrame:
    """Running completed-cart revenue per month (batch or stream)."""
    return carts.where(F.col("abandoned") == 0).groupBy(utc_month(F.col("cart_date")).alias("month")).agg(
        F.sum("cart_value").alias("revenue")
    )


def _write_updates(out_dir: str):
    def write(updates: DataFrame, epoch_id: int) -> None:
        updates.write.mode("overwrite").parquet(os.path.join(out_dir, f"epoch={epoch_id}"))

    return write


def start_monthly(state: DataFrame, out_dir: str, checkpoint_dir: str,
                  available_now: bool = True) -> StreamingQuery:
    """Run a monthly state aggregation, emitting changed months per batch."""
    writer = (
        state.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(_write_updates(out_dir))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _latest(spark: SparkSession, out_dir: str, cols: list[str]) -> DataFrame:
    updates = spark.read.parquet(out_dir)
    latest = updates.groupBy("month").agg(F.max_by(F.struct(*cols), F.col("epoch")).alias("_v"))
    return latest.select("month", *[F.col(f"_v.{c}").alias(c) for c in cols])


def current_abandonment(spark: SparkSession, out_dir: str) -> DataFrame:
    """Latest month, total_carts, abandoned_carts and abandonment_pct."""
    cur = _latest(spark, out_dir, ["total_carts", "abandoned_carts"])
    return cur.select(
        "month", F.col("total_carts").cast("bigint"), F.col("abandoned_carts").cast("bigint"),
        pct(F.col("abandoned_carts"), F.col("total_carts")).alias("abandonment_pct"),
    ).orderBy("month")


def current_revenue(spark: SparkSession, out_dir: str) -> DataFrame:
    """Latest month and revenue."""
    return _latest(spark, out_dir, ["revenue"]).select("month", money(F.col("revenue")).alias("revenue")).orderBy(
        "month"
    )


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query and raise its error, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
