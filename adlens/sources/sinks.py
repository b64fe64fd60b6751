"""Writers: materialized tables, appended logs, upserted views and text lines."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.session import new_run_dir


def write_table(df: DataFrame, path: str, mode: str = "errorifexists", partition_by=None) -> None:
    """Write a Parquet table; by default the path must not exist yet, so nothing is ever replaced.

    Match rows repeat ids and texts, which Zstandard packs into about half the room of Spark's default.
    """
    w = df.write.mode(mode).option("compression", "zstd")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def materialize(spark: SparkSession, df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a fresh folder of the shared work area and read it back.

    The written table is the job's output and cuts the lineage, so later
    actions on the result never recompute the plan.
    """
    path = new_run_dir(spark, job)
    write_table(df, path)
    return spark.read.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under a folder (empty when it does not exist)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(hpath)]


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder; callers do so only with folders that they have made themselves."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def place_file(spark: SparkSession, path: str, text: str) -> bool:
    """Put a small file at ``path``, whole or not at all; False if there is one already.

    Of several writers at once, one succeeds. This holds on local disks and where a
    rename never replaces a file, as on HDFS.
    """
    jvm = spark.sparkContext._jvm
    final = jvm.org.apache.hadoop.fs.Path(path)
    draft = jvm.org.apache.hadoop.fs.Path(final.getParent(), f".{uuid.uuid4().hex}")
    fs = final.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(draft)
    out.write(text.encode())
    out.close()
    try:
        if fs.getUri().getScheme() != "file":
            return not fs.exists(final) and fs.rename(draft, final)
        os.link(draft.toUri().getPath(), final.toUri().getPath())
        return True
    except FileExistsError:
        return False
    finally:
        fs.delete(draft, False)


def claim_offsets(spark: SparkSession, log: str, first: int, count: int) -> int:
    """Reserve ``count`` offsets of the changelog folder ``log``, none below ``first``; returns the lowest.

    Claims are numbered files in ``<log>/_offsets``, each with the offset after its last.
    Whoever places the next number gets the offsets that follow; the others try again.
    """
    folder = f"{log}/_offsets"
    while True:
        claims = sorted(int(n) for n in list_names(spark, folder) if n.isdigit())
        if claims:
            first = max(first, int(spark.read.text(f"{folder}/{claims[-1]}").first()[0]))
        if place_file(spark, f"{folder}/{claims[-1] + 1 if claims else 0}", str(first + count)):
            return first


def move_files(spark: SparkSession, source: str, target: str) -> None:
    """Move the data files of a folder that the caller has written to ``target``, beside what is there."""
    jvm = spark.sparkContext._jvm
    fs = jvm.org.apache.hadoop.fs.Path(target).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for name in list_names(spark, source):
        if name[0] not in "._" and not fs.rename(*[jvm.org.apache.hadoop.fs.Path(d, name) for d in (source, target)]):
            raise OSError(f"cannot move {source}/{name} to {target}")


def write_text_lines(df: DataFrame, column: str, path: str, mode: str = "errorifexists") -> None:
    """Write one text line per row of a string column, as gzipped files."""
    df.select(F.col(column).alias("value")).write.mode(mode).option("compression", "gzip").text(path)


def read_or_empty(spark: SparkSession, path: str, schema, fmt: str = "parquet") -> DataFrame:
    """Read a folder, or an empty DataFrame of ``schema`` if nothing was written there."""
    if path_exists(spark, path):
        return spark.read.schema(schema).format(fmt).load(path)
    return spark.createDataFrame([], schema)
