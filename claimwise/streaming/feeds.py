"""Feeds read as streams, and sinks that make every micro-batch exactly-once.

A feed is a folder of Parquet files; new files become new micro-batches.
Progress lives in a checkpoint folder, so a restarted query resumes where it
stopped.  :class:`UpsertSink` writes each batch as a new version of a keyed
table and skips batches it has already committed, so a replayed batch after a
failure changes nothing.  Only the parts of the table that hold keys of the
batch are rewritten.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from claimwise.plans.storage import TableStore, stored
from claimwise.schemas import RAW_SCHEMAS
from claimwise.sources.raw import conform_source


def read_feed_stream(
    spark: SparkSession,
    location: str,
    name: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet files of one raw feed in ``location``, conformed to its contract.

    By default the feed is ``<location>/<name>.parquet``, one file or a folder
    of part files.  ``file_glob`` instead selects files directly in ``location``.
    """
    reader = spark.readStream.schema(RAW_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
        return conform_source(reader.parquet(location), name)
    # The bracket makes this a pattern: Spark then accepts a file as well as a folder.
    return conform_source(reader.parquet(f"{location.rstrip('/')}/{name}.parque[t]"), name)


def batch_run_id(batch_id: int) -> str:
    return f"{batch_id:012d}"


class UpsertSink:
    """``foreachBatch`` sink that upserts each micro-batch into a versioned table by key.

    ``combine(touched, batch)`` merges the batch with the target rows of the
    keys it touches (for example keeping the newer version, or adding deltas);
    without it, batch rows simply replace target rows of the same key.
    """

    def __init__(self, store: TableStore, table: str, keys: Sequence[str], combine=None):
        self.store, self.table, self.keys = store, table, list(keys)
        self.combine = combine

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        run_id = batch_run_id(batch_id)
        marker = f"{self.table}/_batch"
        if self.store.current_versions().get(marker, "") >= run_id:
            return
        names = self.store.upsert(stored(batch, "batch"), self.table, run_id, self.keys, combine=self.combine)
        self.store.commit(run_id, [*names, marker])


def run_to_completion(writer, checkpoint: str) -> None:
    """Start a stream on everything available now, wait until it has processed it all, and stop."""
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
