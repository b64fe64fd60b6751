"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.operators.joins import fits_broadcast
from adlens.session import new_run_dir

SPACES = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

MAX_BROADCAST_IDS = 4_000_000


def text_of(column: str) -> Column:
    """The text, with null as the empty text."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def lower_ascii(column: Column) -> Column:
    """Lower-case A to Z only, whatever the locale."""
    return F.translate(column, UPPER, UPPER.lower())


def settle(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and read it back.

    Later steps read the written rows, so values that depend on how rows were
    dealt out stay fixed, and a lost executor costs no more than a reread.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def drop_ids(docs: DataFrame, dropped: DataFrame, key: str = "doc_id") -> DataFrame:
    """``docs`` without the rows whose ``key`` is in ``dropped``, a settled one-column table.

    The ids are broadcast only if they are few enough; otherwise both sides are
    shuffled by id. Rows with a null key stay.
    """
    small = dropped.select(F.col(key).alias("_dropped"))
    if fits_broadcast(small, MAX_BROADCAST_IDS):
        small = F.broadcast(small)
    return docs.join(small, docs[key] == small["_dropped"], "left_anti")
