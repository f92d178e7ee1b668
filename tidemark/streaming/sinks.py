"""Keeping targets current from streams of source rows.

``upsert_stream`` runs each micro-batch through the same transform, staging and
keyed upsert as a batch sync, and publishes one target version per
micro-batch. The version is tagged with an id kept in the checkpoint, and the batch id; when a
restarted query replays a batch whose version is already published, the batch
is skipped, so every micro-batch is applied exactly once.

``append_stream`` writes enriched rows with Spark's file sink, whose metadata
log makes each micro-batch's files visible exactly once across restarts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators.audit import latest_versions
from tidemark.plans import sync as sy
from tidemark.plans.spec import TableSpec
from tidemark.sources import fs


def latest_of_batch(spec: TableSpec, batch: DataFrame) -> DataFrame:
    """The latest version of each key in a micro-batch; rows without a key all stay."""
    order = [spec.source_change] if spec.source_change else []
    latest = latest_versions(batch, spec.source_key, order)
    return latest.unionByName(batch.where(F.col(spec.source_key).isNull()))


def checkpoint_id(spark: SparkSession, checkpoint: str) -> str:
    """An id that a stream keeps as long as its checkpoint, and no other stream has."""
    path = f"{checkpoint}/target-id"
    known = fs.read_text(spark, path)
    if known is None:
        known = fs.new_run_id()
        fs.write_text(spark, path, known)
    return known


def upsert_micro_batch(ctx: sy.SyncContext, spec: TableSpec, stream_name: str,
                       batch: DataFrame, batch_id: int) -> None:
    """Transform, stage and upsert one micro-batch; skip it if it was already published."""
    run_id = f"{stream_name}-b{batch_id:012d}"
    if ctx.store.committed_by(spec.name, run_id) is not None:
        return
    rows = sy.build_batch(ctx, spec, latest_of_batch(spec, batch))
    staged = sy.stage_batch(ctx, spec, rows, run_id)
    target = sy.current_target(ctx, spec)
    mark = sy.target_mark(ctx, spec, target)
    sy.load_staged(ctx, spec, target, mark, [staged], run_id)


def upsert_stream(stream: DataFrame, ctx: sy.SyncContext, spec: TableSpec, checkpoint: str,
                  stream_name: str, available_now: bool = True) -> StreamingQuery:
    """Start a query that upserts every micro-batch of ``stream`` into the spec's target.

    A restart with the same checkpoint goes on where the stream stopped; with a new
    checkpoint it is another stream, whatever its name, and applies all its batches.
    """
    stream_name = f"{stream_name}-{checkpoint_id(ctx.spark, checkpoint)}"

    def each(batch: DataFrame, batch_id: int) -> None:
        upsert_micro_batch(ctx, spec, stream_name, batch, batch_id)

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(each)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def append_stream(stream: DataFrame, transform: Callable[[DataFrame], DataFrame],
                  target_path: str, checkpoint: str,
                  available_now: bool = True) -> StreamingQuery:
    """Start a query that appends ``transform(stream)`` to a Parquet target, exactly once."""
    writer = (transform(stream).writeStream.format("parquet")
              .option("path", target_path)
              .option("checkpointLocation", checkpoint)
              .outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
