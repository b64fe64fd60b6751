"""Jobs over single changelogs: ingest, current tables, version histories, compaction, publishing."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.operators.state import latest_envelope
from adlens.plans import inputs
from adlens.plans.reference_sql import (
    current_cte,
    ingest_sql,
    rejects_cte,
    table_sql,
    valid_cte,
    versions_sql,
    with_ctes,
)
from adlens.schemas import VALUES, log_schema
from adlens.session import new_run_dir
from adlens.sources.changelog import log_path, read_log, write_log
from adlens.sources.ingest import all_rejects, clean_records, one_per_seq, valid_raw
from adlens.sources.sinks import claim_offsets, materialize, move_files, path_exists, remove_folder, write_table


# DuckDB SQL stating what the jobs below return.
INGEST_CLIENT_LOG_SQL = ingest_sql("client")
INGEST_RULE_LOG_SQL = ingest_sql("rule")
INGEST_AD_LOG_SQL = ingest_sql("ad")
INGEST_PARTNER_LOG_SQL = ingest_sql("partner")
INGEST_REJECTS_SQL = with_ctes(rejects_cte()) + "SELECT * FROM rejects"
CLIENT_TABLE_SQL = table_sql("client")
RULE_TABLE_SQL = table_sql("rule")
AD_TABLE_SQL = table_sql("ad")
PARTNER_TABLE_SQL = table_sql("partner")
RULE_VERSIONS_SQL = versions_sql("rule")
AD_VERSIONS_SQL = versions_sql("ad")
CLIENT_VERSIONS_SQL = versions_sql("client")
COMPACT_CLIENT_LOG_SQL = (
    with_ctes(valid_cte("client"))
    + "SELECT key, ts, seq, value FROM (SELECT *, row_number() OVER (PARTITION BY key ORDER BY ts DESC, seq DESC) AS rn "
    "FROM v_client) WHERE rn = 1"
)
LIVE_RULE_RECORDS_SQL = with_ctes(valid_cte("rule"), current_cte("rule")) + "SELECT key, value FROM cur_rule"


# ---------------------------------------------------------------- ingest


def ingest_log(spark: SparkSession, source: str, log: str, out_dir: str, fmt: str = "parquet") -> DataFrame:
    """Validate one raw changelog: write clean records and a quarantine table.

    Clean records (one per ``seq``) go to ``<out_dir>/clean``; invalid records,
    with their reason and original value, to ``<out_dir>/quarantine``.
    Returns the clean table.
    """
    raw = read_log(spark, source, log, fmt)
    write_table(all_rejects({log: raw}, keep_value=True), f"{out_dir}/quarantine")
    write_table(clean_records(log, raw).select(*inputs.CLEAN_COLUMNS[log]), f"{out_dir}/clean")
    return spark.read.parquet(f"{out_dir}/clean")


def _ingest_job(log: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return ingest_log(spark, log_path(data_dir, log), log, new_run_dir(spark, f"ingest_{log}_log"))

    job.__name__ = f"ingest_{log}_log"
    job.__doc__ = f"Validate the {log} changelog into a clean changelog and a quarantine table."
    return job


ingest_client_log = _ingest_job("client")
ingest_rule_log = _ingest_job("rule")
ingest_ad_log = _ingest_job("ad")
ingest_partner_log = _ingest_job("partner")


def ingest_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every invalid record of the four changelogs, once, with its first failing reason.

    The quarantine table keeps the original value as JSON text.
    """
    raws = {log: inputs.raw(spark, data_dir, log) for log in ("client", "rule", "ad", "partner")}
    out = materialize(spark, all_rejects(raws, keep_value=True), "ingest_rejects")
    return out.select("log", "seq", "key", "ts", "reason")


# ---------------------------------------------------------------- current tables


def _table_job(log: str):
    key = inputs.KEY[log]

    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        table = inputs.current(spark, data_dir, log)
        return materialize(spark, table, f"{log}_table").select(key, "ts", "seq", *inputs.PAYLOAD[log])

    job.__name__ = f"{log}_table"
    return job


def client_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current profile of every live client: latest valid record per key, deleted keys dropped."""
    return _table_job("client")(spark, data_dir)


def rule_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current version of every live targeting rule."""
    return _table_job("rule")(spark, data_dir)


def ad_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current version of every live ad, with its details flattened."""
    return _table_job("ad")(spark, data_dir)


def partner_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current version of every live ad partner."""
    return _table_job("partner")(spark, data_dir)


# ---------------------------------------------------------------- version histories


def _versions_job(log: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return materialize(spark, inputs.versions(spark, data_dir, log), f"{log}_versions")

    return job


def rule_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid rule record with its validity interval, tombstones included."""
    return _versions_job("rule")(spark, data_dir)


def ad_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid ad record with its validity interval, tombstones included."""
    return _versions_job("ad")(spark, data_dir)


def client_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid client record with its validity interval (a slowly changing dimension)."""
    return _versions_job("client")(spark, data_dir)


# ---------------------------------------------------------------- compaction and publishing


def compact_log(spark: SparkSession, source: str, log: str, target: str) -> DataFrame:
    """Keep each key's latest valid record, tombstones included, as a new changelog at ``target``."""
    compacted = latest_envelope(valid_raw(read_log(spark, source, log)), keep_deleted=True)
    write_table(compacted, target)
    return spark.read.parquet(target)


def compact_client_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the client changelog into a new folder."""
    return compact_log(spark, log_path(data_dir, "client"), "client", new_run_dir(spark, "compact_client_log"))


def publish_current(spark: SparkSession, source: str, log: str, target: str, publish_time, fmt: str = "parquet") -> DataFrame:
    """Append one new record per live key of a changelog to the changelog folder ``target``.

    Each record carries the key's latest value unchanged, ``ts`` =
    ``publish_time`` and a fresh ``seq`` above every ``seq`` already in the
    target. Existing target records are left as they are. ``fmt`` is the
    target's format. Returns the appended records.

    Several publishers can append at once: each claims its offsets before it
    writes, and writes to a folder of its own, whose files then join the target.
    """
    live = latest_envelope(valid_raw(read_log(spark, source, log)), keep_deleted=False)
    live = materialize(spark, live.select("key", "value", F.monotonically_increasing_id().alias("_at")), "published")
    top = read_log(spark, target, log, fmt).agg(F.max("seq")).first()[0] if path_exists(spark, target) else None
    span = live.agg(F.coalesce(F.max("_at") + 1, F.lit(1))).first()[0]
    base = claim_offsets(spark, target, 0 if top is None else top + 1, span)
    at = publish_time if not isinstance(publish_time, str) else F.lit(publish_time).cast("timestamp")
    records = live.select("key", F.lit(at).cast("timestamp").alias("ts"), (F.lit(base) + F.col("_at")).alias("seq"), "value")
    own = f"{target}/_publishing_{base}"
    write_log(records, own, log, fmt)
    move_files(spark, own, target)
    remove_folder(spark, own)
    appended = F.col("seq").between(base, base + span - 1)
    return read_log(spark, target, log, fmt).where(appended).select(*log_schema(log).names)


def last_time(spark: SparkSession, data_dir: str, logs: tuple[str, ...]) -> Column:
    """The greatest ``ts`` of the given logs, as a column."""
    tops = [read_log(spark, log_path(data_dir, log), log).agg(F.unix_micros(F.max("ts"))).first()[0] for log in logs]
    return F.timestamp_micros(F.lit(max((t for t in tops if t is not None), default=None)).cast("long"))


def publish_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-publish the live rules onto a copy of the rule log, stamped with the log's last time."""
    source, target = log_path(data_dir, "rule"), new_run_dir(spark, "publish_records")
    write_table(read_log(spark, source, "rule"), target)
    return publish_current(spark, source, "rule", target, last_time(spark, data_dir, ("rule",)))


PUBLISH_ORDER = ("partner", "ad", "rule", "client")  # what a record refers to is there before it


def side_by_side(records: DataFrame, log: str) -> DataFrame:
    """Records with their value in the column of their log, so that those of all logs fit one table."""
    values = [F.col("value").alias(c) if c == log else F.lit(None).cast(VALUES[c]).alias(c) for c in PUBLISH_ORDER]
    return records.select(F.lit(log).alias("log"), *[c for c in records.columns if c not in ("log", "value")], *values)


def publish_environment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start new changelogs from the current partners, ads, rules and clients; returns the published records."""
    target, now = new_run_dir(spark, "publish_environment"), last_time(spark, data_dir, PUBLISH_ORDER)
    published = [
        side_by_side(publish_current(spark, log_path(data_dir, log), log, log_path(target, log), now), log)
        for log in PUBLISH_ORDER
    ]
    return reduce(DataFrame.unionByName, published)


def import_dump(spark: SparkSession, sources: dict[str, str], fmt: str, out_dir: str) -> DataFrame:
    """Import a dump of changelogs in the service's record format (``json`` or ``avro``).

    ``sources`` gives the folder of each log. Valid records become changelogs in
    ``out_dir``, from which every other job can run; the others go to
    ``<out_dir>/quarantine`` with their original value and the reason. Returns one
    row per record: its reason, or its value in the column of its log.
    """
    report = []
    for log, source in sources.items():
        raw = read_log(spark, source, log, fmt)
        write_table(one_per_seq(valid_raw(raw)), log_path(out_dir, log))
        write_table(all_rejects({log: raw}, keep_value=True), f"{out_dir}/quarantine", mode="append")
        valid = read_log(spark, log_path(out_dir, log), log).withColumn("reason", F.lit(None).cast("string"))
        report.append(side_by_side(valid, log))
    rejects = spark.read.parquet(f"{out_dir}/quarantine").drop("value")
    return reduce(DataFrame.unionByName, report).unionByName(rejects, allowMissingColumns=True)
