"""Stream sources and sinks with exactly-once results across restarts.

* Sources read Parquet files as they land in a folder, with the table's
  declared schema (never inferred).
* Append sinks use Spark's file sink: its commit log makes every micro-batch
  land exactly once, and readers of the folder see committed files only.
* Update sinks (running aggregates) upsert each micro-batch's changed rows
  into a table bucketed by key, rewriting only the buckets the batch
  touches; the batch id labels the merge, so a batch replayed after a
  restart is applied once.  Reading the current state is a plain scan.

Progress and aggregation state live in the query's checkpoint folder, so a
restarted query resumes where the last committed batch ended.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from mealmetrics.operators.merge import DEFAULT_BUCKETS, merge_into_buckets, read_bucketed
from mealmetrics.sources.schemas import ALL_TABLES
from mealmetrics.sources.storage import is_complete, path_exists, remove_own_folder


def stream_table(
    spark: SparkSession,
    folder: str,
    name: str,
    file_pattern: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Rows of table ``name`` as its Parquet files arrive in ``folder``.

    ``file_pattern`` keeps only matching file names (for a folder shared by
    several tables); ``max_files_per_trigger`` bounds each micro-batch.
    """
    reader = spark.readStream.schema(ALL_TABLES[name])
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(folder)


def _trigger(writer, available_now: bool, processing_time: str | None):
    if processing_time:
        return writer.trigger(processingTime=processing_time)
    return writer.trigger(availableNow=available_now) if available_now else writer


def run_append(
    rows: DataFrame,
    sink: str,
    checkpoint: str,
    *,
    processing_time: str | None = None,
    wait: bool = True,
):
    """Append a stream's rows to the Parquet folder ``sink``, exactly once.

    By default processes everything available and stops; with
    ``processing_time`` it keeps running on that schedule.
    """
    writer = (
        rows.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", sink)
    )
    query = _trigger(writer, processing_time is None, processing_time).start()
    if wait and processing_time is None:
        query.awaitTermination()
    return query


def run_upserts(
    updates: DataFrame,
    sink: str,
    checkpoint: str,
    keys: Sequence[str],
    *,
    buckets: int = DEFAULT_BUCKETS,
    processing_time: str | None = None,
    wait: bool = True,
):
    """Run a streaming aggregation in update mode, upserting each batch into a keyed table.

    Each micro-batch's changed rows are first written under
    ``<sink>/_batches/<id>``, so a replayed batch never re-runs the stateful
    plan, then merged into the bucketed table at ``sink`` with the batch id
    as the merge label: a batch is applied exactly once.  The copy is removed
    after that.
    """

    def store(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        label = f"batch-{batch_id:012d}"
        copy = f"{sink}/_batches/{label}"
        copied_here = not is_complete(spark, copy)
        if copied_here:
            batch.write.mode("overwrite").parquet(copy)
        rows = spark.read.schema(batch.schema).parquet(copy)
        merge_into_buckets(spark, sink, keys, rows.select(*keys), rows, label, buckets, only_replaced=True)
        if copied_here:
            remove_own_folder(spark, copy)

    writer = (
        updates.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(store)
    )
    query = _trigger(writer, processing_time is None, processing_time).start()
    if wait and processing_time is None:
        query.awaitTermination()
    return query


def current_state(spark: SparkSession, sink: str, schema: T.StructType) -> DataFrame:
    """The current value of every key in an upsert sink (empty before the first batch)."""
    return read_bucketed(spark, sink, schema)


def appended_rows(spark: SparkSession, sink: str, schema: T.StructType) -> DataFrame:
    """The committed rows of an append sink (empty before the first batch)."""
    if not path_exists(spark, sink):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(sink)
