"""Shared inputs of the jobs: raw logs, clean records, current tables and versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.operators.matching import POINT_COLUMNS
from adlens.operators.state import DEFAULT_BUCKET_SECONDS, bucket_seconds_for, latest_per_key, with_validity
from adlens.sources.changelog import log_path, read_log
from adlens.sources.ingest import clean_records

KEY = {"client": "client_id", "rule": "rule_id", "ad": "ad_id", "partner": "partner_id"}

PAYLOAD = {
    "client": ["has_details", "name", "sex", "age", "country", "city"],
    "rule": [
        "name",
        "ad_announcement_id",
        "has_rule",
        "sex_constraint",
        "age_constraint",
        "country_constraint",
        "city_constraint",
    ],
    "ad": ["has_details", "announcement_name", "announcement_text", "announcement_category", "ad_partner_id"],
    "partner": ["name", "url"],
}

PINGS_PER_TASK = 250_000

CLEAN_COLUMNS = {log: ["key", "ts", "seq", KEY[log], "deleted", *PAYLOAD[log]] for log in KEY}
# The rule log's clean columns put has_rule after the ad id.
CLEAN_COLUMNS["rule"] = [
    "key",
    "ts",
    "seq",
    "rule_id",
    "deleted",
    "name",
    "ad_announcement_id",
    "has_rule",
    "sex_constraint",
    "age_constraint",
    "country_constraint",
    "city_constraint",
]


def raw(spark: SparkSession, data_dir: str, log: str) -> DataFrame:
    return read_log(spark, log_path(data_dir, log), log)


def clean(spark: SparkSession, data_dir: str, log: str, dedupe: bool = True) -> DataFrame:
    return clean_records(log, raw(spark, data_dir, log), dedupe=dedupe).select(*CLEAN_COLUMNS[log])


def current(spark: SparkSession, data_dir: str, log: str) -> DataFrame:
    """Current table of a log: latest valid record per key, deleted keys dropped."""
    return table_of(log, clean(spark, data_dir, log, dedupe=False))


def table_of(log: str, clean_df: DataFrame) -> DataFrame:
    return latest_per_key(clean_df, KEY[log], PAYLOAD[log])


def versions(spark: SparkSession, data_dir: str, log: str, count_writes: bool = False) -> DataFrame:
    """Version history of a log with ``valid_from``/``valid_to``, tombstones included."""
    return versions_of(log, clean(spark, data_dir, log, dedupe=False), count_writes)


def versions_of(log: str, clean_df: DataFrame, count_writes: bool = False) -> DataFrame:
    # Only the client log grows, and one client can write a large share of it.
    width = bucket_seconds_for(clean_df, KEY[log]) if log == "client" else DEFAULT_BUCKET_SECONDS
    v = with_validity(clean_df, KEY[log], width, count_writes)
    cols = [KEY[log], "seq", "valid_from", "valid_to", "deleted", *PAYLOAD[log]]
    if count_writes:
        cols.append("writes")
    return v.select(*cols)


def dealt(records: DataFrame) -> DataFrame:
    """A long log in tasks of about ``PINGS_PER_TASK`` records each, copies together.

    A ping can have many matches; what a task holds then stays the same however long the log is.
    """
    tasks = records.count() // PINGS_PER_TASK
    return records.repartition(tasks, "seq") if tasks > records.sparkSession.sparkContext.defaultParallelism else records


def pings_of(client_clean: DataFrame, once: bool = False) -> DataFrame:
    """Pings: valid non-tombstone client records, one per ``seq``.

    Copies are removed after the projection, so the profile name is never read. ``once``
    says that the records are dealt to tasks and free of copies already.
    """
    records = client_clean.where(~F.col("deleted")).select("seq", "ts", *POINT_COLUMNS)
    return records if once else dealt(records).distinct()


def pings(spark: SparkSession, data_dir: str) -> DataFrame:
    return pings_of(clean(spark, data_dir, "client", dedupe=False))
