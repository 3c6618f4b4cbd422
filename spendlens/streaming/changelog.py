"""Running aggregates kept in a table, exactly once across restarts.

A streaming ``groupBy`` in *update* mode emits, after each micro-batch, the
new value of every group that changed. :func:`start_changelog` writes those
rows with ``foreachBatch`` into ``<table>/batch_id=<n>``, replacing that one
folder. Spark records a batch's offsets in the checkpoint before running it
and replays the same batch id with the same input after a failure, so a
replay rewrites the same folder and no change is ever counted twice. The
aggregation state itself lives in Spark's checkpointed state store.

:func:`current_view` reads the change log back as the current result: for
each group, the row of its latest batch. Every :data:`SNAPSHOT_EVERY` batches
the running job writes the current result to ``<table>-snapshots``, so a view
reads one snapshot and the batches after it, however long the job has run.
A snapshot counts once its number is in ``<table>-complete``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

# Run until the input available at start is processed, then stop.
DRAIN = {"availableNow": True}
# Keep running, starting a micro-batch about once a second.
EVERY_SECOND = {"processingTime": "1 second"}
# Bounds on one micro-batch, so a backlog is worked off in steady steps.
FILES_PER_BATCH = 1000
RECORDS_PER_BATCH = 20_000_000
SNAPSHOT_EVERY = 100


def batch_folder(table: str, batch_id: int) -> str:
    """The folder one micro-batch writes, replaced when the batch is replayed."""
    return f"{table.rstrip('/')}/batch_id={batch_id}"


def start_changelog(
    updates: DataFrame,
    table: str,
    checkpoint: str,
    trigger: dict | None = None,
    query_name: str | None = None,
    keys: list[str] | None = None,
    snapshot_every: int = SNAPSHOT_EVERY,
) -> StreamingQuery:
    """Start writing the changed groups of a streaming aggregate to ``table``.

    With the aggregate's ``keys``, every ``snapshot_every`` batches are folded into a snapshot.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(batch_folder(table, batch_id))
        if keys and (batch_id + 1) % snapshot_every == 0:
            spark = batch.sparkSession
            store_snapshot(spark, table, batch_id, lambda: current_view(spark, table, keys))

    writer = (
        updates.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or DRAIN))
    )
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start()


def start_batches(
    stream: DataFrame,
    handle: Callable[[DataFrame, int], None],
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start an append-mode stream whose micro-batches go to ``handle(batch, batch_id)``."""
    return (
        stream.writeStream.outputMode("append")
        .foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or DRAIN))
        .start()
    )


def run_to_end(query: StreamingQuery) -> None:
    """Wait for a draining query to finish; raise its error if it failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing was written there; other errors are raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def latest_snapshot(spark: SparkSession, table: str) -> int | None:
    """The last batch that a complete snapshot of the change log covers, or None."""
    complete = read_if_written(spark, f"{table.rstrip('/')}-complete")
    return None if complete is None else complete.agg(F.max("batch_id")).first()[0]


def store_snapshot(spark: SparkSession, table: str, batch_id: int, result: Callable[[], DataFrame]) -> None:
    """Store the ``result`` up to ``batch_id``; a replayed batch finds its snapshot complete and keeps it."""
    covered = latest_snapshot(spark, table)
    if covered is not None and covered >= batch_id:
        return
    result().write.mode("overwrite").parquet(batch_folder(f"{table.rstrip('/')}-snapshots", batch_id))
    spark.range(1).coalesce(1).write.mode("overwrite").parquet(batch_folder(f"{table.rstrip('/')}-complete", batch_id))


def current_view(spark: SparkSession, table: str, keys: list[str], schema=None) -> DataFrame:
    """The latest row of every group in a change log (``batch_id`` dropped).

    A group changes at most once per batch, so its latest row is the one with
    the largest batch id; ``max_by`` picks it in a hash aggregate with
    partial aggregation, without sorting the log. Null keys are groups of
    their own. An empty log (no batch yet) gives an empty result with
    ``schema`` when one is supplied.
    """
    log = read_if_written(spark, table)
    if log is None:
        if schema is None:
            raise ValueError(f"{table} holds no batch yet, so its columns are unknown")
        return spark.createDataFrame([], schema)
    covered = latest_snapshot(spark, table)
    if covered is not None:
        # The folder's number is a partition column, so earlier batches are not read.
        snapshot = spark.read.parquet(batch_folder(f"{table.rstrip('/')}-snapshots", covered))
        log = log.where(F.col("batch_id") > covered).unionByName(snapshot.withColumn("batch_id", F.lit(covered)))
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    latest = log.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col("batch_id")).alias("_latest")
    )
    return latest.select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in values])
