"""Publishing tables atomically on plain Parquet.

Built-in Parquet tables cannot be merged in place, and overwriting a path
that is also being read is unsafe.  Every table version is therefore written
to its own folder (``<root>/<table>/run=<run_id>``) and becomes visible only
when a commit record naming it is appended to ``<root>/_commits``.  Several
tables can be committed together, so a run that fails before its commit
leaves every earlier published version readable, and a restarted run simply
writes its versions again.  Readers pick, per table, the version of the
latest committed run.

A table that later runs merge into is written in parts by a hash of its key,
with Spark's partitioned writes.  A merge rewrites only the parts that hold
keys of the new rows; the commit names those parts, and the others stay where
they are.
"""

from __future__ import annotations

import datetime as dt
import re
import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from claimwise.functions.columns import packed_key, unpacked_key
from claimwise.operators.joins import broadcast_if_bounded

# Parts of a table that runs merge into; a merge of few rows rewrites few of them.
TABLE_PARTS = 32
_PART = "_part"
# Each part is merged in this many slices, so that a large table's parts don't each need one large task.
_SLICES = 32

# Hashed keys and ids make up most of a table; Parquet's default codec hardly shrinks them.
_CODEC = "zstd"

_COMMIT_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType(), False),
    T.StructField("table_name", T.StringType(), False),
    T.StructField("committed_at", T.TimestampNTZType(), False),
])


def shared_work_dir(spark: SparkSession) -> str:
    """The folder for intermediate tables that every executor can read: ``spark.checkpoint.dir``.

    A session on one machine (``local[...]``) without that setting gets a new
    temporary folder as its checkpoint folder.  A cluster without it is an
    error, because files in a machine's own folder are lost to the others.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        master = spark.sparkContext.master
        if not re.match(r"local(\[|$)", master):
            raise ValueError(f"set spark.checkpoint.dir to a folder shared by all executors (master is {master})")
        d = tempfile.mkdtemp(prefix="claimwise-")
        spark.sparkContext.setCheckpointDir(d)
    return d.rstrip("/")


def new_run_id(now: dt.datetime | None = None) -> str:
    """Sortable run id: UTC time to the microsecond plus a random suffix."""
    now = now or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    return now.strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def fresh_root(spark: SparkSession, job: str) -> str:
    """A new folder for one job invocation under the shared work folder."""
    return f"{shared_work_dir(spark)}/claimwise/{job}/{new_run_id()}"


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once under the shared work folder and return the table read back.

    Cuts the lineage of a plan that several later steps use: a lost executor
    re-reads the files instead of repeating the work, and column pruning and
    filters reach them.
    """
    path = fresh_root(df.sparkSession, job)
    df.write.parquet(path, compression=_CODEC)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def warehouse_root(spark: SparkSession, location: str) -> str:
    """The folder where tables built from the feeds in ``location`` are published, the same in every run."""
    return f"{shared_work_dir(spark)}/claimwise/warehouse/{uuid.uuid5(uuid.NAMESPACE_URL, location.rstrip('/')).hex}"


def _hashed_keys(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if f.name.endswith("_key") and isinstance(f.dataType, T.StringType)]


class TableStore:
    """Versioned Parquet tables under ``root`` with an append-only commit log."""

    def __init__(self, spark: SparkSession, root: str, parts: int = TABLE_PARTS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.parts = parts

    def version_path(self, table: str, run_id: str) -> str:
        return f"{self.root}/{table}/run={run_id}"

    def write(self, df: DataFrame, table: str, run_id: str, partition_by: list[str] | None = None) -> str:
        """Write one version (replacing a half-written attempt of the same run); not yet visible."""
        path = self.version_path(table, run_id)
        w = df.write.mode("overwrite")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(path, compression=_CODEC)
        return path

    def _part_of(self, keys: Sequence[str]):
        return F.pmod(F.xxhash64(*keys), F.lit(self.parts)).cast("int")

    def parts_of(self, rows: DataFrame, keys: Sequence[str]) -> set[int]:
        """The parts in which rows with the keys of ``rows`` lie."""
        return {r[0] for r in rows.select(self._part_of(keys)).distinct().collect()}

    def merged(self, target: DataFrame, batch: DataFrame, keys: Sequence[str], part_keys: Sequence[str]) -> DataFrame:
        """``target`` with the rows of ``batch`` in place of those with the same ``keys``, few parts to a task.

        If few rows are replaced, the others stay where they are.  Otherwise both
        are moved once, to where they are compared and then written.
        NULL keys are equal to each other.
        """
        from claimwise.plans.incremental import null_safe_match, sync_columns

        # Keys of the batch that the target may hold, found by their hashes.
        known = target.select(F.xxhash64(*keys).alias("_hash"))
        again = stored(batch.select(*keys, F.xxhash64(*keys).alias("_hash")).distinct().join(known, "_hash", "left_semi").select(*keys),
                       "replaced_keys")
        few = broadcast_if_bounded(again)
        if few is not again:
            kept = target.join(few, null_safe_match(target, few, keys), "left_anti")
            return sync_columns(kept, batch).unionByName(batch)

        hashed = _hashed_keys(batch)
        rows = sync_columns(target, batch).withColumn("_new", F.lit(0)).unionByName(batch.withColumn("_new", F.lit(1)))
        place = {_PART: self._part_of(part_keys), "_slice": F.pmod(F.xxhash64(*keys, F.lit("slice")), F.lit(_SLICES))}
        moved = rows.withColumns(place).withColumns({c: packed_key(c) for c in hashed}).repartition(_PART, "_slice")
        newest_first = Window.partitionBy(_PART, "_slice", *keys).orderBy(F.desc("_new"))
        kept = moved.withColumn("_rank", F.rank().over(newest_first)).where("_rank = 1")
        return kept.withColumns({c: unpacked_key(c) for c in hashed}).select(*batch.columns)

    def gathered(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """``df`` with the rows of each part by ``keys`` in few tasks.

        Hashed keys are as good as random and make up most of a fact's size,
        so they travel packed.
        """
        hashed = _hashed_keys(df)
        moved = df.withColumn(_PART, self._part_of(keys)).withColumns({c: packed_key(c) for c in hashed}).hint("rebalance", _PART)
        return moved.withColumns({c: unpacked_key(c) for c in hashed}).drop(_PART)

    def write_parts(self, df: DataFrame, table: str, run_id: str, keys: Sequence[str], gather: bool = True) -> list[str]:
        """Write rows into their parts by ``keys``; returns the names of the parts written, for the commit.

        ``gather=False`` is for rows that a join, grouping or merge has just dealt out: they are
        written from where they are, in more files if there are many.
        """
        path = self.version_path(table, run_id)
        rows = self.gathered(df, keys) if gather else df
        rows.withColumn(_PART, self._part_of(keys)).write.mode("overwrite").partitionBy(_PART).parquet(path, compression=_CODEC)
        try:
            found = self.spark.read.parquet(path).select(_PART).distinct().collect()
        except AnalysisException:  # no rows, so no files
            found = []
        return [f"{table}/{_PART}={r[0]}" for r in found]

    def replace_parts(self, df: DataFrame, table: str, run_id: str, keys: Sequence[str], gather: bool = True) -> list[str]:
        """Write a whole table in parts; the names returned also retire all its earlier parts."""
        written = self.write_parts(df, table, run_id, keys, gather)
        if not written:
            self.write(df.limit(0), table, run_id)
        return [table, *written]

    def upsert(self, batch: DataFrame, table: str, run_id: str, keys: Sequence[str], part_keys: Sequence[str] | None = None,
               combine=None) -> list[str]:
        """Replace or insert the rows of ``batch`` by ``keys``; returns the names to commit.

        Only parts that hold keys of the batch are read and rewritten.
        ``part_keys`` must be among ``keys``.  ``combine(touched, batch)`` may
        first merge the batch with the target rows of its keys.
        """
        from claimwise.plans.incremental import null_safe_match

        part_keys = part_keys or keys
        whole = not any(n.startswith(f"{table}/{_PART}=") for n in self._names(table, self.current_versions()))
        target = self.read(table, None if whole else self.parts_of(batch, part_keys))
        if target is not None and combine is not None:
            touched = batch.select(*keys).distinct()
            batch = combine(target.join(touched, null_safe_match(target, touched, keys), "left_semi"), batch)
        write = self.replace_parts if whole else self.write_parts
        if target is None:
            return write(batch, table, run_id, part_keys)
        return write(self.merged(target, batch, keys, part_keys), table, run_id, part_keys, gather=False)

    def commit(self, run_id: str, tables: list[str], committed_at: dt.datetime | None = None) -> None:
        """Make the given versions visible together by appending one commit file."""
        ts = committed_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        rows = [(run_id, t, ts) for t in tables]
        self.spark.createDataFrame(rows, _COMMIT_SCHEMA).coalesce(1).write.mode("append").json(
            f"{self.root}/_commits"
        )

    def publish(self, df: DataFrame, table: str, run_id: str | None = None) -> DataFrame:
        """Write and commit one table, then return the committed version read back."""
        run_id = run_id or new_run_id()
        self.write(df, table, run_id)
        self.commit(run_id, [table])
        return self.spark.read.parquet(self.version_path(table, run_id))

    def _commits(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(_COMMIT_SCHEMA).json(f"{self.root}/_commits")
        except AnalysisException:
            return None

    def current_versions(self) -> dict[str, str]:
        """Committed run id of every table (the commit log is tiny: one row per table per run)."""
        log = self._commits()
        if log is None:
            return {}
        rows = log.groupBy("table_name").agg(F.max("run_id").alias("run_id")).collect()
        return {r["table_name"]: r["run_id"] for r in rows}

    @staticmethod
    def _names(table: str, versions: dict[str, str]) -> list[str]:
        """The parts that make up a table, or the table itself if it is in one piece."""
        since = versions.get(table, "")
        parts = [n for n, run in versions.items() if n.startswith(f"{table}/{_PART}=") and run >= since]
        return sorted(parts) or [table] * (table in versions)

    def read(self, table: str, parts: set[int] | None = None, pending: tuple[str, list[str]] | None = None) -> DataFrame | None:
        """The committed version of ``table``, or None if it was never committed.

        ``parts`` limits the read to some parts of a table written in parts.
        ``pending``, a run id and names from a write, are read as if committed.
        """
        versions = self.current_versions()
        if pending:
            versions |= dict.fromkeys(pending[1], pending[0])
        names = self._names(table, versions)
        if not names:
            return None
        wanted = [n for n in names if parts is None or n == table or int(n.rpartition("=")[2]) in parts]
        found = self.spark.read.parquet(
            *[self.version_path(table, versions[n]) + n.removeprefix(table) for n in wanted or names[:1]]
        )
        return found if wanted else found.limit(0)
