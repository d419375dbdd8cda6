"""The sheet-export merge as a file stream: each export lands as files in a
folder and is typed and merged exactly as in the batch merge, against the
table as it stands after all earlier exports.

Stream progress is checkpointed; each micro-batch merges its exports through
the same ledgered merge, so a micro-batch replayed after a restart skips exports already recorded and no
export is inserted twice. No event-time window or watermark is involved, so
carts with an old cart_date merge like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartlens.ingest.merge import MergeTable, export_ids, merge_exports
from cartlens.schema import SHEET_EXPORTS


def export_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = 1, bytes_per_batch: int = 256 << 20) -> DataFrame:
    """Sheet export lines arriving as Parquet files.

    Every micro-batch looks its keys up in the whole cart table. Without
    ``files_per_batch`` a backlog is taken ``bytes_per_batch`` at a time, so that
    the number of look-ups follows its size and not its number of exports."""
    limit = ("maxBytesPerTrigger", bytes_per_batch) if files_per_batch is None else ("maxFilesPerTrigger", files_per_batch)
    return spark.readStream.schema(SHEET_EXPORTS).option(*limit).option("latestFirst", False).parquet(landing_dir)


def _merge_batch(table: MergeTable, landing_dir: str):
    def merge_micro_batch(lines: DataFrame, epoch_id: int) -> None:
        # A micro-batch may hold some files of an export only, so it just names
        # the exports that arrived; each is read whole from the folder.
        landed = table.spark.read.schema(SHEET_EXPORTS).parquet(landing_dir)
        merge_exports(table, landed.where(F.col("batch_id").isin(export_ids(lines))))

    return merge_micro_batch


def start_stream_merge(stream: DataFrame, table: MergeTable, checkpoint_dir: str, landing_dir: str,
                       available_now: bool = True) -> StreamingQuery:
    """Merge each arriving export into ``table``; the table must already
    hold its starting rows (see :func:`cartlens.ingest.merge.create_table`).

    ``landing_dir`` is the folder that ``stream`` reads. An export may have
    any number of files, which must all be there when its first one is seen:
    write it with one Spark job, or move it in when it is complete."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(_merge_batch(table, landing_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
