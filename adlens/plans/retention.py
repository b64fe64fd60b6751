"""Cutting old history off the changelogs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.operators.state import latest_envelope
from adlens.plans.changelogs import side_by_side
from adlens.schemas import LOGS
from adlens.session import new_run_dir
from adlens.sources.changelog import log_path, read_log
from adlens.sources.ingest import valid_raw
from adlens.sources.sinks import write_table

KEEP_DAYS = 7


def trim_log(records: DataFrame, cutoff: Column) -> DataFrame:
    """Valid records from ``cutoff`` on, and before them each key's state at that time.

    Every lookup at a time from ``cutoff`` on finds what it found before. A key whose
    state is a tombstone needs no record to be absent.
    """
    recent = records.where(F.col("ts") >= cutoff).distinct()
    return recent.unionByName(latest_envelope(records.where(F.col("ts") < cutoff), keep_deleted=False))


def trim_logs(spark: SparkSession, sources: dict[str, str], out_dir: str, keep_days: int = KEEP_DAYS) -> dict[str, DataFrame]:
    """Write trimmed copies of changelogs to ``out_dir``; the sources stay as they are.

    The cutoff lies ``keep_days`` before the last valid record of all the logs.
    """
    valid = {log: valid_raw(read_log(spark, path, log)) for log, path in sources.items()}
    tops = reduce(DataFrame.unionByName, [records.agg(F.unix_micros(F.max("ts")).alias("top")) for records in valid.values()])
    top = tops.agg(F.max("top")).first()[0] or 0
    cutoff = F.timestamp_micros(F.lit(top - keep_days * 86_400_000_000).cast("long"))
    for log, records in valid.items():
        write_table(trim_log(records, cutoff), log_path(out_dir, log))
    return {log: read_log(spark, log_path(out_dir, log), log) for log in sources}


def trim_changelogs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The records that stay when all four changelogs are cut to their last week."""
    trimmed = trim_logs(spark, {log: log_path(data_dir, log) for log in LOGS}, new_run_dir(spark, "trim_changelogs"))
    return reduce(DataFrame.unionByName, [side_by_side(records, log) for log, records in trimmed.items()])
