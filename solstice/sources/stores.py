"""Stores on plain Parquet: checked tables, keyed upserts and run partitions.

New content is computed and written in full beside the live data first, so a failing input never touches
it, and a store can be rewritten from a plan that reads it. What a crash leaves half done is finished or
taken back by the next read or write through this module. One writer per store is assumed.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from solstice.session import ensure_checkpoint_dir
from solstice.sources.tables import bounded_broadcast, latest_per_key


class TableCheckError(ValueError):
    """A write was refused: a declared column is missing or holds nulls."""


def staging_path(spark: SparkSession, label: str) -> str:
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/staging-{label}-{uuid.uuid4().hex}"


def remove_staged(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this process made (under the checkpoint folder); nothing else."""
    base = f"{ensure_checkpoint_dir(spark).rstrip('/')}/staging-"
    if not path.startswith(base):
        raise ValueError(f"not a staging folder of this session: {path}")
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(jvm_path, True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds any data file or partition. Asks the file system, so that a store that
    cannot be read is an error where it is read, and never taken for an absent one."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(jvm_path)) and any(not f.getPath().getName().startswith(("_", ".")) for f in fs.listStatus(jvm_path))


def check_columns(df: DataFrame, schema: list[tuple[str, str]], required: list[str] | None = None) -> DataFrame:
    """Project to the declared columns and types; fail on a missing column or a null.

    Nulls are counted in one aggregate pass before anything is written.
    """
    missing = [c for c, _ in schema if c not in df.columns]
    if missing:
        raise TableCheckError(f"missing declared columns: {missing}")
    projected = df.select(*[F.col(c).cast(t).alias(c) for c, t in schema])
    req = [c for c, _ in schema] if required is None else required
    counts = projected.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in req]).first()
    nulls = {c: counts[c] for c in req if counts[c]}
    if nulls:
        raise TableCheckError(f"nulls in required columns: {nulls}")
    return projected


def _hadoop(spark: SparkSession, *paths: str):
    """The file system of the first path, and all of them as Hadoop paths."""
    found = [spark._jvm.org.apache.hadoop.fs.Path(p) for p in paths]
    return found[0].getFileSystem(spark._jsc.hadoopConfiguration()), *found


# Tables that this process has written: only these may be deleted once they are replaced.
_written: set[str] = set()


def restore_table(spark: SparkSession, path: str) -> None:
    """Give a table its name back if a crash struck between the two renames of ``replace_table``."""
    fs, current = _hadoop(spark, path)
    parent = current.getParent()
    if fs.exists(current) or parent is None or not fs.exists(parent):
        return
    former = [f for f in fs.listStatus(parent) if f.getPath().getName().startswith(f"{current.getName()}.former-")]
    if former:
        fs.rename(max(former, key=lambda f: f.getPath().getName()).getPath(), current)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """The table at ``path``, restored first if a replacement was cut short."""
    restore_table(spark, path)
    return spark.read.parquet(path)


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Replace the table at ``path`` with ``df``; returns the table as read back.

    The new table is written in full beside the old one and then takes its name. A failure leaves the old
    table; after a crash between the two renames the next ``read_table`` or write brings it back. The replaced
    table is deleted if this process wrote it. One from elsewhere is not this library's to delete: it stays as
    ``{path}.former-{time}-...``.
    """
    spark = df.sparkSession
    restore_table(spark, path)
    mark = f"{time.time_ns()}-{uuid.uuid4().hex}"
    fs, new, current, former = _hadoop(spark, f"{path}.next-{mark}", path, f"{path}.former-{mark}")
    df.write.parquet(new.toString())
    replaced = fs.exists(current)
    if replaced and not fs.rename(current, former):
        raise OSError(f"cannot move {path}; the new table is in {new.toString()}")
    if not fs.rename(new, current):
        if replaced:
            fs.rename(former, current)
        raise OSError(f"cannot name the new table {path}; it is in {new.toString()}")
    if replaced and path in _written:
        fs.delete(former, True)
    _written.add(path)
    spark.catalog.refreshByPath(path)
    return spark.read.parquet(path)


def write_checked(df: DataFrame, path: str, schema: list[tuple[str, str]], required: list[str] | None = None) -> DataFrame:
    """Checked write: project, cast, reject missing columns and nulls, replace, read back."""
    return replace_table(check_columns(df, schema, required), path)


@dataclass
class UpsertResult:
    table: DataFrame
    gained: int
    written: bool


def upsert(batch: DataFrame, path: str, keys: list[str], order: str, values: list[str], day_of: str | None = None) -> UpsertResult:
    """Last write wins per key; rows gained are reported and an unchanged store is not rewritten.

    The batch is first reduced to its latest row per key (``order`` breaks ties, then values).
    Existing keys absent from the batch are kept; keys in the batch take the batch's row unless
    the store already holds a row with a later ``order``.

    ``day_of`` names the key whose UTC date partitions the store (column ``day``): only the days in the batch
    are then read, and only those that change are written. Without it the store is one small table.
    """
    spark = batch.sparkSession
    cols = [*keys, order, *values]
    new = latest_per_key(batch.select(*cols), keys, order, values).select(*cols)
    if day_of is None:
        restore_table(spark, path)
        if not path_exists(spark, path):
            table = replace_table(new, path)
            return UpsertResult(table, table.count(), True)
        old = spark.read.parquet(path).select(*cols)
        merged = latest_per_key(old.unionByName(new), keys, order, values).select(*cols)
        if merged.exceptAll(old).isEmpty():
            return UpsertResult(old, 0, False)
        before = old.count()
        table = replace_table(merged, path)
        return UpsertResult(table, table.count() - before, True)

    finish_days(spark, path)
    new = new.withColumn("day", F.to_date(day_of))
    schema = new.schema
    if path_exists(spark, path):
        # One value per calendar day of the batch, so that the scan opens only their folders.
        days = [r["day"] for r in batch.select(F.to_date(day_of).alias("day")).distinct().collect()]
        old = spark.read.schema(schema).parquet(path).filter(F.col("day").isin(days))
        merged = latest_per_key(old.unionByName(new), keys, order, values).select(*cols).withColumn("day", F.to_date(day_of))
    else:
        old, merged = spark.createDataFrame([], schema), new
    merged, stage = staged(merged, "upsert")
    changed = merged.exceptAll(old).select("day").distinct()
    changed_days = [r["day"] for r in changed.collect()]
    if changed_days:
        gained = merged.count() - old.count()
        replace_days(merged.filter(F.col("day").isin(changed_days)), path)
    remove_staged(spark, stage)
    if not changed_days:
        return UpsertResult(_days(spark, path, schema, cols), 0, False)
    return UpsertResult(_days(spark, path, schema, cols), gained, True)


def _days(spark: SparkSession, path: str, schema: StructType, cols: list[str]) -> DataFrame:
    """A day-partitioned store; an empty frame while nothing has been stored."""
    stored = path_exists(spark, path)
    return (spark.read.schema(schema).parquet(path) if stored else spark.createDataFrame([], schema)).select(*cols)


def replace_days(rows: DataFrame, path: str) -> None:
    """Replace the partitions ``day=...`` of a store that occur in ``rows``; the others keep their files.

    Spark swaps partitions one after the other. So the rows are first written to ``{path}/_pending-...``, a name
    that readers skip: if the swap is cut short, ``finish_days`` carries it through from there.
    """
    spark = rows.sparkSession
    pending = f"{path}/_pending-{time.time_ns()}-{uuid.uuid4().hex}"
    rows.write.parquet(pending)
    _swap_days(spark, pending, path, rows.schema)
    fs, made = _hadoop(spark, pending)
    fs.delete(made, True)


def _swap_days(spark: SparkSession, pending: str, path: str, schema: StructType) -> None:
    spark.read.schema(schema).parquet(pending).hint("rebalance", "day").write.mode("overwrite") \
        .option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)


def finish_days(spark: SparkSession, path: str) -> None:
    """Carry through replacements of days that a crash cut short, oldest first.

    Rows written in full replace their days again; half-written ones never reached the store. Either is
    then renamed to ``_done-...``, since it was made by another run.
    """
    fs, store = _hadoop(spark, path)
    if not fs.exists(store):
        return
    for name in sorted(f.getPath().getName() for f in fs.listStatus(store) if f.getPath().getName().startswith("_pending-")):
        _, pending, success, done = _hadoop(spark, f"{path}/{name}", f"{path}/{name}/_SUCCESS", f"{path}/{name.replace('_pending', '_done', 1)}")
        if fs.exists(success):
            _swap_days(spark, pending.toString(), path, spark.read.parquet(pending.toString()).schema)
        fs.rename(pending, done)


def staged(df: DataFrame, label: str) -> tuple[DataFrame, str]:
    """Materialise ``df`` in the shared checkpoint folder and read it back (cuts lineage to the store)."""
    spark = df.sparkSession
    stage = staging_path(spark, label)
    df.write.mode("overwrite").parquet(stage)
    return spark.read.parquet(stage), stage


# Up to this many values of a partition column are named in the filter of a scan, which then opens only their folders.
LISTED_PARTITIONS = 2000


def changed_partitions(batch: DataFrame, root: str, keys: list[str]) -> DataFrame:
    """Partition keys of ``batch`` whose stored content differs from the batch (new ones included)."""
    spark = batch.sparkSession
    touched = batch.select(*keys).distinct()
    if not path_exists(spark, root):
        return touched
    stored = spark.read.schema(batch.schema).parquet(root).select(*batch.columns)
    last = keys[-1]
    values = [r[last] for r in touched.select(last).distinct().limit(LISTED_PARTITIONS + 1).collect()]
    if len(values) <= LISTED_PARTITIONS:
        stored = stored.filter(F.col(last).isin(values))
    old = stored.join(bounded_broadcast(touched), keys, "left_semi").select(*batch.columns)
    return batch.exceptAll(old).select(*keys).union(old.exceptAll(batch).select(*keys)).distinct()


def write_run_partitions(df: DataFrame, root: str, partition_cols: tuple[str, ...] = ("region_id", "run_key"),
                         changed_only: bool = False, keys: list[str] | None = None, stored_apart: bool = False) -> int:
    """Store each (region, run) as its own partition; rewriting a run replaces only that run.

    With ``changed_only`` the batch is first compared with the store and only partitions whose
    content would change are written, so replaying a batch writes nothing. The rows are staged in
    the shared checkpoint folder first (the store may be among the inputs) unless ``stored_apart``
    says that they are read from files of their own already, then rebalanced on the
    partition columns: AQE writes one file per run in the common case and splits a run that holds
    a large share of the rows over several tasks. Returns the number of partitions written (-1: all).
    """
    cols = list(partition_cols)
    spark = df.sparkSession
    rows, stages, n = df, [], -1
    if not stored_apart:
        rows, stage = staged(df, "partitions")
        stages.append(stage)
    if changed_only:
        changed, stage = staged(changed_partitions(rows, root, keys or cols), "changed")
        stages.append(stage)
        n = changed.count()
        rows = rows.join(bounded_broadcast(changed), keys or cols, "left_semi")
    if n:
        rows.hint("rebalance", *cols).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*cols).parquet(root)
    for stage in stages:
        remove_staged(spark, stage)
    return n


def quarantine_write(rejected: DataFrame, root: str) -> None:
    """Keep rejected rows with their reason, one partition per run; a replayed batch replaces its own.

    Rows of plants without a region are kept under the region "unknown". Most runs reject a few rows in every region:
    a folder per region as well would cost a file for each handful of rows.
    """
    spark = rejected.sparkSession
    rows = rejected.fillna("unknown", subset=["region_id"])
    if path_exists(spark, root):
        own = rows.select("region_id", "run_key").distinct()
        stored = spark.read.schema(rows.schema).parquet(root).join(own.select("run_key").distinct(), "run_key", "left_semi")
        rows = rows.unionByName(stored.join(own, ["region_id", "run_key"], "left_anti"))
    write_run_partitions(rows, root, ("run_key",))
