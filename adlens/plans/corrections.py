"""Correcting what is stored: matches after late records, and the traces of deleted clients."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.operators.joins import lookup_join, settle
from adlens.operators.matching import match_at_time
from adlens.plans import inputs
from adlens.plans.matching import MATCH_SCHEMA, run_matching
from adlens.plans.replay import with_arrival
from adlens.schemas import MATCH_COLUMNS
from adlens.session import new_run_dir
from adlens.sources.changelog import log_path, read_log
from adlens.sources.ingest import clean_records, one_per_seq, valid_raw
from adlens.sources.sinks import read_or_empty, write_table


def flag_late(clean: DataFrame, allowed_lag_seconds: int = 3600) -> DataFrame:
    """Add ``late``: the log had already reached a time more than the allowed lag past the record's own."""
    arrived = with_arrival(clean)
    lag = F.unix_micros("ts") - F.unix_micros("event_ts")
    return arrived.withColumn("late", lag > allowed_lag_seconds * 1_000_000).withColumn("ts", F.col("event_ts")).drop("event_ts")


def kept_matches(stored: DataFrame, touched: DataFrame, removed: DataFrame) -> DataFrame:
    """The rows of a match log without those in ``removed``, all of which are of rules in ``touched`` (``_touched``).

    Rows of other rules, mostly nearly all, stay where they lie and are not moved between tasks.
    """
    of_rule = [("rule_id", "_touched", False)]
    again = lookup_join(stored, touched, of_rule, how="left_semi", salt_by=["seq"])
    again = again.join(removed.select("seq", "rule_id"), ["seq", "rule_id"], "left_anti").select(*stored.columns)
    return again.union(lookup_join(stored, touched, of_rule, how="left_anti", salt_by=["seq"]))


def repair_matches(spark: SparkSession, data_dir: str, stored: DataFrame, out_dir: str) -> DataFrame:
    """Correct a stored match log whose matches were made before late rule and ad records arrived.

    Only rules that a late record can have touched are matched again: those with a
    late record of their own and those that ever named an ad with one. Writes the
    rows to ``remove`` and ``add`` to ``<out_dir>/corrections`` and the corrected
    log to ``<out_dir>/match_log``; returns the corrections.
    """
    clean = {log: inputs.clean(spark, data_dir, log) for log in ("rule", "ad")}
    late = {log: flag_late(clean[log]).where("late").select(inputs.KEY[log]).distinct() for log in clean}
    late_ads = late["ad"].withColumnRenamed("ad_id", "ad_announcement_id")
    naming = clean["rule"].join(late_ads, "ad_announcement_id", "left_semi").select("rule_id")
    touched = settle(late["rule"].union(naming).distinct())

    rules = inputs.versions_of("rule", clean["rule"]).join(touched, "rule_id", "left_semi")
    now = match_at_time(inputs.pings(spark, data_dir), rules, inputs.versions_of("ad", clean["ad"]))
    known = touched.withColumnRenamed("rule_id", "_touched")
    before = lookup_join(stored, known, [("rule_id", "_touched", False)], salt_by=["seq"])
    both = before.select(*MATCH_COLUMNS, F.lit(-1).alias("_n")).union(now.select(*MATCH_COLUMNS, F.lit(1)))
    changed = both.groupBy(*MATCH_COLUMNS).agg(F.sum("_n").alias("_n")).where("_n <> 0")
    action = F.when(F.col("_n") < 0, "remove").otherwise("add").alias("action")
    write_table(changed.select(action, *MATCH_COLUMNS), f"{out_dir}/corrections")

    corrections = spark.read.parquet(f"{out_dir}/corrections")
    kept = kept_matches(stored, known, corrections.where("action = 'remove'"))
    added = corrections.where("action = 'add'").select(*MATCH_COLUMNS)
    write_table(kept.select(*MATCH_COLUMNS).union(added), f"{out_dir}/match_log")
    return corrections


def erase_clients(spark: SparkSession, client_source: str, matches: DataFrame, out_dir: str) -> DataFrame:
    """Take deleted clients out of the client log and the match log.

    A client is deleted if its latest valid record is a tombstone. The new client
    log at ``<out_dir>/client_log.parquet`` holds every valid record once, except
    the deleted clients' profiles; their tombstones stay, so that later readers
    delete them too. Invalid records are left out, as they may hold such a profile.
    The new match log is ``<out_dir>/match_log``. Returns a receipt per client.
    """
    raw = read_log(spark, client_source, "client")
    records = clean_records("client", raw, dedupe=False).select("client_id", "seq", "ts", "deleted")
    latest = records.groupBy("client_id").agg(F.max(F.struct("ts", "seq", "deleted")).alias("_l"))
    deleted = latest.where("_l.deleted").select("client_id", F.col("_l.ts").alias("deleted_ts"))
    write_table(deleted, f"{out_dir}/deleted")
    deleted = spark.read.parquet(f"{out_dir}/deleted")
    ids = deleted.select(F.col("client_id").alias("_gone"))

    profile_of = F.when(F.col("value").isNotNull(), F.col("key"))
    log = one_per_seq(valid_raw(raw)).withColumn("_profile_of", profile_of)
    kept = lookup_join(log, ids, [("_profile_of", "_gone", False)], how="left_anti", salt_by=["seq"])
    write_table(kept.drop("_profile_of"), log_path(out_dir, "client"))
    gone = [("client_id", "_gone", False)]
    write_table(lookup_join(matches, ids, gone, how="left_anti", salt_by=["seq"]), f"{out_dir}/match_log")

    profiles = lookup_join(records.where("not deleted").select("client_id", "seq"), ids, gone, salt_by=["seq"]).distinct()
    removed = [
        profiles.groupBy("client_id").agg(F.count("*").alias("records_removed")),
        lookup_join(matches, ids, gone, salt_by=["seq"]).groupBy("client_id").agg(F.count("*").alias("matches_removed")),
    ]
    return reduce(lambda a, b: a.join(b, "client_id", "left"), removed, deleted).na.fill(0)


def erase_deleted_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the logs, then erase deleted clients from the client log and the match log."""
    out_dir = new_run_dir(spark, "erase_deleted_clients")
    sources = [log_path(data_dir, log) for log in ("client", "rule", "ad")]
    match_log = run_matching(spark, *sources, f"{out_dir}/before")["match_log"]
    matches = read_or_empty(spark, match_log, MATCH_SCHEMA).select(*MATCH_COLUMNS)
    return erase_clients(spark, sources[0], matches, out_dir)
