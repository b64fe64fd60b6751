"""Matching jobs: replay of every ping, current snapshot, point-in-time views and variants.

The replay (``ad_matches``) is the flagship: every ping is matched against the
rule and ad versions in force at its own ``ts``, which makes the result
deterministic whatever order the logs were written in. Pings are deduplicated
by ``seq`` (one shuffle, pre-aggregated map-side); the rule index and the ad
versions are broadcast after a size check, so the pings are not shuffled again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adlens.functions.keys import match_key, match_log_line
from adlens.operators.joins import in_order, lookup_join
from adlens.operators.matching import (
    POINT_COLUMNS,
    ad_side,
    as_match_rows,
    attach_ads,
    match_at_time,
    match_current,
    rule_side,
    satisfied_pairs,
)
from adlens.operators.state import in_force, state_at
from adlens.operators.views import newest_ids, upsert_view
from adlens.plans import inputs
from adlens.plans.reference_sql import (
    MATCH_KEY_SQL,
    MATCH_OUT,
    SNAPSHOT_MATCHES,
    TIMED_MATCHES,
    current_cte,
    satisfied_sql,
    state_at_cte,
    valid_cte,
    with_ctes,
)
from adlens.schemas import MATCH_COLUMNS
from adlens.session import new_run_dir
from adlens.sources.changelog import log_path, read_log
from adlens.sources.ingest import all_rejects, clean_records
from adlens.sources.sinks import materialize, read_or_empty, write_table, write_text_lines

MATCH_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in MATCH_COLUMNS[:-2]]
    + [T.StructField("ts", T.TimestampType()), T.StructField("seq", T.LongType())]
)


# DuckDB SQL stating what the jobs below return.
AD_MATCHES_SQL = TIMED_MATCHES + f"SELECT {MATCH_KEY_SQL} AS match_key, {MATCH_OUT}, ts, seq FROM matches"
AD_MATCHES_SNAPSHOT_SQL = SNAPSHOT_MATCHES + f"SELECT {MATCH_KEY_SQL} AS match_key, * FROM snap"
AD_MATCHES_REPEATED_SQL = (
    TIMED_MATCHES
    + f"SELECT {MATCH_KEY_SQL} AS match_key, m.rule_id, m.client_id, m.ad_announcement_id, m.announcement_name, "
    "m.announcement_text, m.announcement_category, m.ad_partner_id, m.ts, m.seq FROM matches m "
    "JOIN v_rule w ON w.key = m.rule_id AND w.value IS NOT NULL AND w.ts <= m.ts"
)
_LAST_TS = "(SELECT max(ts) FROM (SELECT ts FROM client_log UNION ALL SELECT ts FROM rule_log UNION ALL SELECT ts FROM ad_log))"
AD_MATCHES_AS_OF_SQL = with_ctes(
    valid_cte("client"),
    valid_cte("rule"),
    valid_cte("ad"),
    state_at_cte("client", _LAST_TS),
    state_at_cte("rule", _LAST_TS),
    state_at_cte("ad", _LAST_TS),
    "snap AS (SELECT r.key AS rule_id, c.key AS client_id, a.key AS ad_announcement_id, "
    "a.value.announcement_details.name AS announcement_name, a.value.announcement_details.text AS announcement_text, "
    "a.value.announcement_details.category AS announcement_category, "
    "a.value.announcement_details.ad_partner_id AS ad_partner_id "
    "FROM at_client c JOIN at_rule r ON "
    + satisfied_sql("r", "c")
    + " JOIN at_ad a ON a.key = r.value.ad_announcement_id)",
) + f"SELECT {MATCH_KEY_SQL} AS match_key, * FROM snap"
MATCH_VIEW_SQL = (
    TIMED_MATCHES
    + f"SELECT {MATCH_KEY_SQL} AS match_key, {MATCH_OUT}, ts, seq FROM (SELECT *, row_number() OVER (PARTITION BY "
    "client_id, rule_id, ad_announcement_id ORDER BY ts DESC, seq DESC) AS rn FROM matches) WHERE rn = 1"
)
PARTNER_ENRICHMENT_SQL = TIMED_MATCHES.replace("WITH ", "WITH " + valid_cte("partner") + ",\n" + current_cte("partner") + ",\n", 1) + (
    f"SELECT {MATCH_KEY_SQL} AS match_key, m.rule_id, m.client_id, m.ad_announcement_id, m.announcement_name, "
    "m.announcement_text, m.announcement_category, m.ad_partner_id, m.ts, m.seq, p.value.name AS partner_name, "
    "p.value.url AS partner_url FROM matches m LEFT JOIN cur_partner p ON p.key = m.ad_partner_id"
)
ADS_ALL_RULES_SQL = with_ctes(
    valid_cte("client"),
    valid_cte("rule"),
    valid_cte("ad"),
    current_cte("client"),
    current_cte("rule"),
    current_cte("ad"),
    "ad_rules AS (SELECT a.key AS ad_id, r.key AS rule_id, r.has_rule, r.l_sex, r.l_age, r.l_country, r.l_city "
    "FROM cur_ad a JOIN cur_rule r ON r.value.ad_announcement_id = a.key)",
    "per_ad AS (SELECT ad_id, count(*) AS rules FROM ad_rules GROUP BY ad_id)",
    "passed AS (SELECT c.key AS client_id, x.ad_id, count(*) AS passed FROM cur_client c JOIN ad_rules x ON "
    + satisfied_sql("x", "c")
    + " GROUP BY c.key, x.ad_id)",
) + (
    "SELECT p.client_id, p.ad_id AS ad_announcement_id, n.rules FROM passed p JOIN per_ad n ON n.ad_id = p.ad_id "
    "WHERE p.passed = n.rules"
)
ONE_AD_PER_PING_SQL = TIMED_MATCHES + (
    f"SELECT {MATCH_KEY_SQL} AS match_key, {MATCH_OUT}, ts, seq FROM (SELECT *, row_number() OVER (PARTITION BY seq "
    "ORDER BY ad_announcement_id, rule_id) AS rn FROM matches) WHERE rn = 1"
)
UNROUTABLE_MATCHES_SQL = TIMED_MATCHES + "SELECT seq, ts, client_id, rule_id FROM pairs WHERE ad_id IS NULL"


def match_pings(spark: SparkSession, data_dir: str, strategy: str = "indexed") -> DataFrame:
    """Match rows of every ping (lazy; the basis of the match reports)."""
    return match_at_time(
        inputs.pings(spark, data_dir),
        inputs.versions(spark, data_dir, "rule"),
        inputs.versions(spark, data_dir, "ad"),
        strategy=strategy,
    )


def match_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who matched what, and when, without the ads' texts: for jobs that keep few of the matches."""
    pings = inputs.pings(spark, data_dir).select("seq", "ts", *POINT_COLUMNS)
    pairs = satisfied_pairs(pings, rule_side(inputs.versions(spark, data_dir, "rule"), timed=True), at="ts")
    ads = ad_side(inputs.versions(spark, data_dir, "ad"), timed=True).select("a_id", "a_from", "a_to")
    return attach_ads(pairs, ads, at="ts").select("seq", "ts", "client_id", "rule_id", "ad_announcement_id")


def with_ad_texts(spark: SparkSession, data_dir: str, matched: DataFrame) -> DataFrame:
    """Match rows from the ids of matches, with the ad as it was at that time."""
    return as_match_rows(attach_ads(matched, ad_side(inputs.versions(spark, data_dir, "ad"), timed=True), at="ts"))


def pair_outcomes(pings: DataFrame, rule_versions: DataFrame, ad_versions: DataFrame) -> DataFrame:
    """Satisfied (ping, rule) pairs with their outcome: ``match`` or ``unroutable``.

    One left lookup of the ad sorts every satisfied pair: a rule without an ad
    id is ``unroutable``; an ad id with no ad in force drops the pair; any
    other pair is a ``match`` carrying the ad's fields.
    """
    pairs = satisfied_pairs(pings, rule_side(rule_versions, timed=True), at="ts")
    ads = ad_side(ad_versions, timed=True)
    joined = lookup_join(
        pairs,
        ads,
        [("ad_announcement_id", "a_id", False)],
        in_force(F.col("a_from"), F.col("a_to"), F.col("ts")),
        how="left",
        salt_by=["client_id", "rule_id", "ts"],
    )
    outcome = F.when(F.col("ad_announcement_id").isNull(), F.lit("unroutable")).when(
        F.col("a_id").isNotNull(), F.lit("match")
    )
    out = joined.withColumn("outcome", outcome).where(F.col("outcome").isNotNull())
    out = out.withColumn("ad_announcement_id", F.col("a_id"))
    out = out.withColumn("match_key", F.when(F.col("outcome") == "match", match_key()))
    return out.select(*MATCH_COLUMNS, "outcome")


def outcome_rows(pings: DataFrame, rule_versions: DataFrame, ad_versions: DataFrame, outcome: str) -> DataFrame:
    """The satisfied pairs of one outcome; only the rules that can have it are compared."""
    adless = F.col("ad_announcement_id").isNull()
    rules = rule_versions.where(adless if outcome == "unroutable" else ~adless)
    return pair_outcomes(pings, rules, ad_versions).where(F.col("outcome") == outcome)


def write_outcomes(pings: DataFrame, rule_versions: DataFrame, ad_versions: DataFrame, path: str, mode: str, strict: bool = False) -> None:
    """Write the satisfied pairs to a folder per outcome under ``path``.

    Each folder is written on its own, as writing both at once would sort all matches,
    ad texts included, by outcome.
    """
    unroutable = outcome_rows(pings, rule_versions, ad_versions, "unroutable")
    if strict:
        failure = F.raise_error(F.format_string("rule %s names no ad but matched ping %s", "rule_id", "seq"))
        unroutable = unroutable.withColumn("rule_id", failure.cast("string"))
    write_table(unroutable.select(*MATCH_COLUMNS), f"{path}/outcome=unroutable", mode)
    matches = outcome_rows(pings, rule_versions, ad_versions, "match")
    write_table(matches.select(*MATCH_COLUMNS), f"{path}/outcome=match", mode)


def run_matching(
    spark: SparkSession,
    client_source: str,
    rule_source: str,
    ad_source: str,
    out_dir: str,
    strict: bool = False,
) -> dict[str, str]:
    """The matching job: quarantine invalid records, match pings, keep unroutable pairs aside.

    Writes ``<out_dir>/quarantine`` (invalid records of the three logs) and
    appends to ``<out_dir>/pairs``, partitioned by outcome: the match log is
    ``pairs/outcome=match`` and the unroutable pairs sit beside it in
    ``pairs/outcome=unroutable``. With ``strict`` a satisfied pair whose rule
    names no ad fails the job instead. Returns the paths.
    """
    raws = {
        "client": read_log(spark, client_source, "client"),
        "rule": read_log(spark, rule_source, "rule"),
        "ad": read_log(spark, ad_source, "ad"),
    }
    # The skipped records are listed with their reason; their values stay in the raw logs, so the
    # client log is read again only for its key, id, ts and seq columns.
    write_table(all_rejects(raws), f"{out_dir}/quarantine", mode="append")
    pings = inputs.pings_of(clean_records("client", raws["client"], dedupe=False))
    rules = inputs.versions_of("rule", clean_records("rule", raws["rule"], dedupe=False))
    ads = inputs.versions_of("ad", clean_records("ad", raws["ad"], dedupe=False))
    write_outcomes(pings, rules, ads, f"{out_dir}/pairs", "append", strict)
    return {
        "quarantine": f"{out_dir}/quarantine",
        "match_log": f"{out_dir}/pairs/outcome=match",
        "unroutable": f"{out_dir}/pairs/outcome=unroutable",
    }


def _run(spark: SparkSession, data_dir: str, job: str) -> dict[str, str]:
    return run_matching(
        spark,
        log_path(data_dir, "client"),
        log_path(data_dir, "rule"),
        log_path(data_dir, "ad"),
        new_run_dir(spark, job),
    )


def ad_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ping against the rules and ads in force at its time, one row per (ping, rule)."""
    paths = _run(spark, data_dir, "ad_matches")
    return read_or_empty(spark, paths["match_log"], MATCH_SCHEMA).select(*MATCH_COLUMNS)


def unroutable_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Satisfied (ping, rule) pairs whose rule names no ad: the matching job's rejects."""
    adless = inputs.versions(spark, data_dir, "rule").where(F.col("ad_announcement_id").isNull())
    pairs = satisfied_pairs(inputs.pings(spark, data_dir), rule_side(adless, timed=True), at="ts")
    return materialize(spark, pairs.select("seq", "ts", "client_id", "rule_id"), "unroutable_matches")


def repeated_matches(
    pings: DataFrame, rule_versions_with_writes: DataFrame, ad_versions: DataFrame, ts_from: str = "ts"
) -> DataFrame:
    """Match rows repeated once per write of the rule so far, as a running list of rule writes gives them."""
    pairs = satisfied_pairs(pings, rule_side(rule_versions_with_writes, timed=True, with_writes=True), at="ts")
    joined = attach_ads(pairs, ad_side(ad_versions, timed=True), at="ts")
    copies = joined.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("writes").cast("int"))))
    return as_match_rows(copies, ts_from=ts_from)


def ad_matches_repeated(spark: SparkSession, data_dir: str) -> DataFrame:
    """The replay with write multiplicity: a match repeats once per write of its rule so far."""
    rows = repeated_matches(
        inputs.pings(spark, data_dir),
        inputs.versions(spark, data_dir, "rule", count_writes=True),
        inputs.versions(spark, data_dir, "ad"),
    )
    return materialize(spark, rows, "ad_matches_repeated")


def current_points(clients: DataFrame) -> DataFrame:
    """Client table rows in the shape the matcher probes with."""
    return clients.select(*POINT_COLUMNS)


def snapshot_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current clients against current rules and ads (lazy)."""
    return match_current(
        current_points(inputs.current(spark, data_dir, "client")),
        inputs.current(spark, data_dir, "rule"),
        inputs.current(spark, data_dir, "ad"),
    )


def ad_matches_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which ads each live client can see now; written as the current eligibility table."""
    return materialize(spark, snapshot_matches(spark, data_dir), "ad_matches_snapshot")


def matches_as_of(spark: SparkSession, data_dir: str, instant) -> DataFrame:
    """Clients, rules and ads in force at ``instant``, matched as in the snapshot."""
    state = {
        log: state_at(inputs.clean(spark, data_dir, log, dedupe=False), inputs.KEY[log], inputs.PAYLOAD[log], instant)
        for log in ("client", "rule", "ad")
    }
    return match_current(current_points(state["client"]), state["rule"], state["ad"])


def last_record_time(spark: SparkSession, data_dir: str, logs=("client", "rule", "ad")):
    """Greatest ``ts`` over the given logs, as a column, so that no time zone but Spark's plays a part."""
    tops = [inputs.raw(spark, data_dir, log).agg(F.max("ts").alias("t")) for log in logs]
    union = tops[0]
    for t in tops[1:]:
        union = union.unionByName(t)
    micros = union.agg(F.unix_micros(F.max("t"))).first()[0]
    return F.timestamp_micros(F.lit(micros).cast("long"))


def ad_matches_as_of(spark: SparkSession, data_dir: str, instant=None) -> DataFrame:
    """Eligibility at a past instant; by default at the last record of the three logs."""
    at = instant if instant is not None else last_record_time(spark, data_dir)
    return matches_as_of(spark, data_dir, at)


def match_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest match per (client, rule, ad), upserted into a view table."""
    newest = newest_ids(match_ids(spark, data_dir))
    return upsert_view(spark, new_run_dir(spark, "match_view"), with_ad_texts(spark, data_dir, newest), reduced=True)


def match_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One human-readable line per match, written to a text sink."""
    matched = with_ad_texts(spark, data_dir, in_order(match_ids(spark, data_dir), "ad_announcement_id"))
    path = new_run_dir(spark, "match_log_lines")
    write_text_lines(matched.select(match_log_line().alias("line")), "line", path)
    return spark.read.text(path).withColumnRenamed("value", "line")


def with_partners(matches: DataFrame, partners: DataFrame) -> DataFrame:
    """Add the current partner's name and URL to each match; unknown partners give nulls."""
    p = partners.select(
        F.col("partner_id").alias("p_id"), F.col("name").alias("partner_name"), F.col("url").alias("partner_url")
    )
    joined = lookup_join(matches, p, [("ad_partner_id", "p_id", False)], how="left", salt_by=["seq", "rule_id"])
    return joined.drop("p_id")


def partner_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every match with its ad partner's current name and URL."""
    return with_partners(match_pings(spark, data_dir), inputs.current(spark, data_dir, "partner"))


def all_rules_eligibility(clients: DataFrame, rules: DataFrame, ads: DataFrame) -> DataFrame:
    """(client, ad) pairs where the client satisfies every live rule of the ad."""
    live_rules = rules.join(ads.select(F.col("ad_id").alias("ad_announcement_id")), "ad_announcement_id", "left_semi")
    per_ad = live_rules.groupBy("ad_announcement_id").agg(F.count("*").alias("rules"))
    pairs = satisfied_pairs(current_points(clients), rule_side(live_rules, timed=False))
    passed = pairs.groupBy("client_id", "ad_announcement_id").agg(F.count("*").alias("passed"))
    joined = lookup_join(
        passed, per_ad.withColumnRenamed("ad_announcement_id", "n_ad"), [("ad_announcement_id", "n_ad", False)]
    )
    return joined.where(F.col("passed") == F.col("rules")).select("client_id", "ad_announcement_id", "rules")


def ads_all_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict eligibility: a client sees an ad only if it satisfies all of the ad's live rules."""
    return all_rules_eligibility(
        inputs.current(spark, data_dir, "client"),
        inputs.current(spark, data_dir, "rule"),
        inputs.current(spark, data_dir, "ad"),
    )


def one_ad_per_ping(spark: SparkSession, data_dir: str) -> DataFrame:
    """The single ad to display for each ping with any match: the smallest (ad id, rule id) in binary order."""
    best = F.min(F.struct("ad_announcement_id", "rule_id", "client_id", "ts")).alias("_best")
    chosen = match_ids(spark, data_dir).groupBy("seq").agg(best).select("seq", "_best.*")
    return with_ad_texts(spark, data_dir, chosen)
