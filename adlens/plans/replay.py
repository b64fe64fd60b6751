"""Replays of the matching in other execution styles: scheduled increments and arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adlens.operators.matching import POINT_COLUMNS
from adlens.plans import inputs
from adlens.plans.matching import MATCH_SCHEMA, repeated_matches, write_outcomes
from adlens.schemas import MATCH_COLUMNS
from adlens.session import new_run_dir
from adlens.sources.changelog import log_path, read_log
from adlens.sources.ingest import all_rejects, clean_records
from adlens.sources.sinks import path_exists, read_or_empty, write_table

OUTCOME_SCHEMA = T.StructType([*MATCH_SCHEMA, T.StructField("outcome", T.StringType())])

# ---------------------------------------------------------------- scheduled increments


def read_mark(spark: SparkSession, state_dir: str) -> int | None:
    """The high-water ``seq`` stored by the last successful run, or None before the first."""
    marks = f"{state_dir}/marks"
    if not path_exists(spark, marks):
        return None
    return spark.read.parquet(marks).agg(F.max("high_water")).first()[0]


def run_increment(
    spark: SparkSession, client_source: str, rule_source: str, ad_source: str, state_dir: str
) -> DataFrame:
    """One scheduled run: match the pings above the stored mark and append them to the match log.

    The run's rows go to ``pairs/from_seq=<first seq>``, matches and unroutable
    pairs apart by ``outcome``, written in overwrite mode, so a run that failed before storing its mark is replaced
    when retried. The new mark is stored only after the append succeeded.
    Returns the whole match log.
    """
    mark = read_mark(spark, state_dir)
    floor = -1 if mark is None else mark
    raws = {
        "client": read_log(spark, client_source, "client"),
        "rule": read_log(spark, rule_source, "rule"),
        "ad": read_log(spark, ad_source, "ad"),
    }
    new_client = raws["client"] if mark is None else raws["client"].where(F.col("seq") > mark)
    top = new_client.agg(F.max("seq")).first()[0]
    pairs_dir = f"{state_dir}/pairs"
    if top is not None:
        batch = new_client.where(F.col("seq") <= top)
        first = floor + 1
        # Folders keyed by the run's first seq are replaced when a failed run is retried.
        write_table(
            all_rejects({"client": batch}, keep_value=True), f"{state_dir}/quarantine/from_seq={first}", mode="overwrite"
        )
        # The rule and ad logs are read whole on every run; their rejects are kept per run beside the others.
        write_table(
            all_rejects({"rule": raws["rule"], "ad": raws["ad"]}, keep_value=True),
            f"{state_dir}/quarantine_lookups/from_seq={first}",
            mode="overwrite",
        )
        pings = inputs.pings_of(clean_records("client", batch, dedupe=False))
        rules = inputs.versions_of("rule", clean_records("rule", raws["rule"], dedupe=False))
        ads = inputs.versions_of("ad", clean_records("ad", raws["ad"], dedupe=False))
        write_outcomes(pings, rules, ads, f"{pairs_dir}/from_seq={first}", "overwrite")
        spark.createDataFrame([(first, int(top))], "first_seq long, high_water long").write.mode("append").parquet(
            f"{state_dir}/marks"
        )
    pairs = read_or_empty(spark, pairs_dir, OUTCOME_SCHEMA)
    return pairs.where("outcome = 'match'").select(*MATCH_COLUMNS)


def ad_matches_incremental(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Scheduled matching that resumes from a stored high-water mark (one run on a fresh state)."""
    return run_increment(
        spark,
        log_path(data_dir, "client"),
        log_path(data_dir, "rule"),
        log_path(data_dir, "ad"),
        state_dir or new_run_dir(spark, "ad_matches_incremental"),
    )


# ---------------------------------------------------------------- arrival order


def with_arrival(clean: DataFrame, block: int = 1 << 20) -> DataFrame:
    """Replace ``ts`` by the log's arrival clock: the greatest ``ts`` written up to each ``seq``.

    The log's own write order is ``seq``; the clock it had reached when a
    record arrived is the running maximum of ``ts``. It is computed in two
    levels (within blocks of offsets, then across a one-row-per-block
    summary), so no task holds the whole log.
    """
    d = clean.withColumn("event_ts", F.col("ts")).withColumn("_blk", F.floor(F.col("seq") / F.lit(block)))
    w_in = Window.partitionBy("_blk").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    d = d.withColumn("_max_in", F.max("ts").over(w_in))
    per_blk = d.groupBy("_blk").agg(F.max("ts").alias("_blk_max"))
    w_blk = Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    prior = per_blk.select("_blk", F.max("_blk_max").over(w_blk).alias("_prev_max"))
    d = d.join(prior, "_blk", "left").withColumn("ts", F.greatest("_max_in", "_prev_max"))
    return d.drop("_blk", "_max_in", "_prev_max")


def arrival_order_matches(client_clean: DataFrame, rule_clean: DataFrame, ad_clean: DataFrame) -> DataFrame:
    """Matches as a record-at-a-time matcher produces them when it processes records on arrival.

    Every log is replayed on its arrival clock, so a lookup sees the rule and
    ad records that had arrived, in write order, when the ping arrived, and a
    rule counts once per write that had arrived (a running list of rule writes).
    Output times are the pings' own ``ts``.
    """
    pings = with_arrival(client_clean).where(~F.col("deleted")).select("seq", "ts", "event_ts", *POINT_COLUMNS)
    rules = inputs.versions_of("rule", with_arrival(rule_clean).drop("event_ts"), count_writes=True)
    ads = inputs.versions_of("ad", with_arrival(ad_clean).drop("event_ts"))
    return repeated_matches(pings, rules, ads, ts_from="event_ts")


def ad_matches_arrival_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay in arrival order, where each lookup sees only the records that had arrived first."""
    clients = inputs.clean(spark, data_dir, "client", dedupe=False).select("seq", "ts", "deleted", *POINT_COLUMNS).distinct()
    return arrival_order_matches(
        clients, inputs.clean(spark, data_dir, "rule"), inputs.clean(spark, data_dir, "ad")
    )
