"""Data-quality checks on current rules, clients, ads and on the raw logs themselves."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions.constraints import lower_list
from adlens.plans import inputs
from adlens.plans.reference_sql import WHITE_SPACE_CLASS, current_cte, lc, valid_cte, with_ctes

# Starts or ends with a character of the Unicode White_Space property.
PADDED = r"^\p{IsWhite_Space}|\p{IsWhite_Space}\z"

STRING_LISTS = ["sex_constraint", "country_constraint", "city_constraint"]

# ---------------------------------------------------------------- reference SQL

_PAD = f"'^{WHITE_SPACE_CLASS}|{WHITE_SPACE_CLASS}$'"


def _sql_padded(x: str) -> str:
    return f"coalesce(regexp_matches({x}, {_PAD}), false)"


def _sql_any_padded(xs: str) -> str:
    return f"coalesce(len(list_filter({xs}, lambda x: {_sql_padded('x')})) > 0, false)"


def _sql_case_dup(xs: str) -> str:
    return f"coalesce(len(list_distinct(list_transform({xs}, lambda x: {lc('x')}))) < len({xs}), false)"


_RL = "r.value.rule"
_RULE_CHECKS = [
    ("null_rule", f"{_RL} IS NULL"),
    ("no_ad", "r.value.ad_announcement_id IS NULL"),
    ("unknown_ad", "r.value.ad_announcement_id IS NOT NULL AND r.value.ad_announcement_id NOT IN (SELECT key FROM cur_ad)"),
    (
        "empty_list",
        " OR ".join(f"coalesce(len({_RL}.{c}) = 0, false)" for c in ("sex_constraint", "country_constraint", "city_constraint")),
    ),
    ("age_ignored", f"{_RL}.age_constraint IS NOT NULL AND len({_RL}.age_constraint) <> 2"),
    ("age_reversed", f"coalesce(len({_RL}.age_constraint) = 2 AND {_RL}.age_constraint[1] > {_RL}.age_constraint[2], false)"),
    ("padded_value", " OR ".join(_sql_any_padded(f"{_RL}.{c}") for c in ("sex_constraint", "country_constraint", "city_constraint"))),
    ("case_duplicate", " OR ".join(_sql_case_dup(f"{_RL}.{c}") for c in ("sex_constraint", "country_constraint", "city_constraint"))),
]

# DuckDB SQL stating what the jobs below return.
RULE_LINT_SQL = with_ctes(valid_cte("rule"), valid_cte("ad"), current_cte("rule"), current_cte("ad")) + " UNION ALL ".join(
    f"SELECT r.key AS rule_id, '{name}' AS issue FROM cur_rule r WHERE {cond}" for name, cond in _RULE_CHECKS
)
_CD = "c.value.client_details"
_CLIENT_CHECKS = [
    ("no_details", f"{_CD} IS NULL"),
    ("null_sex", f"{_CD} IS NOT NULL AND {_CD}.sex IS NULL"),
    ("null_age", f"{_CD} IS NOT NULL AND {_CD}.age IS NULL"),
    ("null_country", f"{_CD} IS NOT NULL AND {_CD}.country IS NULL"),
    ("null_city", f"{_CD} IS NOT NULL AND {_CD}.city IS NULL"),
    ("age_out_of_range", f"{_CD} IS NOT NULL AND ({_CD}.age < 0 OR {_CD}.age > 120)"),
    (
        "padded_value",
        f"{_CD} IS NOT NULL AND ({_sql_padded(_CD + '.sex')} OR {_sql_padded(_CD + '.country')} "
        f"OR {_sql_padded(_CD + '.city')})",
    ),
]
CLIENT_LINT_SQL = with_ctes(valid_cte("client"), current_cte("client")) + " UNION ALL ".join(
    f"SELECT c.key AS client_id, '{name}' AS issue FROM cur_client c WHERE {cond}" for name, cond in _CLIENT_CHECKS
)
ORPHAN_ADS_SQL = with_ctes(valid_cte("rule"), valid_cte("ad"), current_cte("rule"), current_cte("ad")) + (
    "SELECT a.key AS ad_announcement_id, a.value.announcement_details.name AS announcement_name, "
    "a.value.announcement_details.ad_partner_id AS ad_partner_id FROM cur_ad a "
    "WHERE a.key NOT IN (SELECT value.ad_announcement_id FROM cur_rule WHERE value.ad_announcement_id IS NOT NULL)"
)
UNKNOWN_PARTNER_ADS_SQL = with_ctes(
    valid_cte("ad"),
    valid_cte("partner"),
    current_cte("ad"),
    current_cte("partner"),
    "last_p AS (SELECT key, value IS NULL AS deleted FROM (SELECT *, row_number() OVER (PARTITION BY key "
    "ORDER BY ts DESC, seq DESC) AS rn FROM v_partner) WHERE rn = 1)",
) + (
    "SELECT a.key AS ad_announcement_id, a.value.announcement_details.ad_partner_id AS ad_partner_id, "
    "coalesce(l.deleted, false) AS deleted FROM cur_ad a LEFT JOIN last_p l ON l.key = a.value.announcement_details.ad_partner_id "
    "WHERE a.value.announcement_details.ad_partner_id IS NOT NULL "
    "AND a.value.announcement_details.ad_partner_id NOT IN (SELECT key FROM cur_partner)"
)


def _sql_norm(xs: str) -> str:
    return f"list_sort(list_distinct(list_transform({xs}, lambda x: {lc('x')})))"


DUPLICATE_RULES_SQL = with_ctes(
    valid_cte("rule"),
    current_cte("rule"),
    "sig AS (SELECT key AS rule_id, (value.ad_announcement_id, value.rule IS NULL, "
    f"{_sql_norm('value.rule.sex_constraint')}, value.rule.age_constraint, "
    f"{_sql_norm('value.rule.country_constraint')}, {_sql_norm('value.rule.city_constraint')}) AS s FROM cur_rule)",
) + (
    "SELECT rule_id, min(rule_id) OVER (PARTITION BY s) AS group_id, count(*) OVER (PARTITION BY s) AS group_size "
    "FROM sig QUALIFY count(*) OVER (PARTITION BY s) >= 2"
)
DUPLICATE_RECORDS_SQL = " UNION ALL ".join(
    f"SELECT '{log}' AS log, seq, count(*) AS copies, count(DISTINCT (key, ts, value)) = 1 AS identical "
    f"FROM {log}_log GROUP BY seq HAVING count(*) > 1"
    for log in ("client", "rule", "ad", "partner")
)
LATE_RECORDS_SQL = with_ctes(
    valid_cte("client"),
    "pm AS (SELECT seq, key, ts, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max "
    "FROM v_client)",
) + (
    "SELECT seq, key, ts, CAST(epoch_ms(prior_max) - epoch_ms(ts) AS BIGINT) AS lag_ms FROM pm "
    "WHERE ts < prior_max - INTERVAL 1 HOUR"
)


def padded(c: Column) -> Column:
    return F.coalesce(c.rlike(PADDED), F.lit(False))


def reduce_or(conds: list[Column]) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return out


def _any_list(pred) -> Column:
    return reduce_or([F.coalesce(F.exists(F.col(c), pred), F.lit(False)) for c in STRING_LISTS])


def _issues(pairs: list[tuple[str, Column]]) -> Column:
    return F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in pairs]), lambda x: x.isNotNull())


def rule_issues(rules: DataFrame, ads: DataFrame) -> DataFrame:
    """One row per (live rule, issue)."""
    live_ads = ads.select(F.col("ad_id").alias("_ad"), F.lit(True).alias("_known"))
    r = rules.join(live_ads, F.col("ad_announcement_id") == F.col("_ad"), "left")
    age = F.col("age_constraint")

    def has_empty() -> Column:
        return reduce_or([F.coalesce(F.size(c) == 0, F.lit(False)) for c in STRING_LISTS])

    def case_dup(c: str) -> Column:
        return F.coalesce(F.size(F.array_distinct(lower_list(c))) < F.size(c), F.lit(False))

    issues = _issues(
        [
            ("null_rule", ~F.col("has_rule")),
            ("no_ad", F.col("ad_announcement_id").isNull()),
            ("unknown_ad", F.col("ad_announcement_id").isNotNull() & F.col("_known").isNull()),
            ("empty_list", has_empty()),
            ("age_ignored", age.isNotNull() & (F.size(age) != 2)),
            ("age_reversed", F.coalesce((F.size(age) == 2) & (F.get(age, 0) > F.get(age, 1)), F.lit(False))),
            ("padded_value", _any_list(padded)),
            ("case_duplicate", case_dup("sex_constraint") | case_dup("country_constraint") | case_dup("city_constraint")),
        ]
    )
    return r.select("rule_id", F.explode(issues).alias("issue"))


def rule_lint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Issues of live rules that make their audience surprising."""
    return rule_issues(inputs.current(spark, data_dir, "rule"), inputs.current(spark, data_dir, "ad"))


def client_issues(clients: DataFrame) -> DataFrame:
    """One row per (live client, issue)."""
    details = F.col("has_details")
    issues = _issues(
        [
            ("no_details", ~details),
            ("null_sex", details & F.col("sex").isNull()),
            ("null_age", details & F.col("age").isNull()),
            ("null_country", details & F.col("country").isNull()),
            ("null_city", details & F.col("city").isNull()),
            ("age_out_of_range", details & F.coalesce((F.col("age") < 0) | (F.col("age") > 120), F.lit(False))),
            ("padded_value", details & (padded(F.col("sex")) | padded(F.col("country")) | padded(F.col("city")))),
        ]
    )
    return clients.select("client_id", F.explode(issues).alias("issue"))


def client_lint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live client profiles that cannot satisfy ordinary targeting constraints."""
    return client_issues(inputs.current(spark, data_dir, "client"))


def orphan_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live ads that no live rule targets."""
    ads = inputs.current(spark, data_dir, "ad")
    targeted = inputs.current(spark, data_dir, "rule").select(F.col("ad_announcement_id").alias("_t")).distinct()
    out = ads.join(targeted, F.col("ad_id") == F.col("_t"), "left_anti")
    return out.select(F.col("ad_id").alias("ad_announcement_id"), "announcement_name", "ad_partner_id")


def unknown_partner_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live ads whose partner id names no live partner; ``deleted`` if that partner was deleted."""
    ads = inputs.current(spark, data_dir, "ad").where(F.col("ad_partner_id").isNotNull())
    partners = inputs.table_of("partner", inputs.clean(spark, data_dir, "partner", dedupe=False))
    latest = (
        inputs.clean(spark, data_dir, "partner", dedupe=False)
        .groupBy("partner_id")
        .agg(F.max(F.struct("ts", "seq", "deleted")).alias("_l"))
        .select(F.col("partner_id").alias("_pid"), F.col("_l.deleted").alias("_deleted"))
    )
    unknown = ads.join(partners.select(F.col("partner_id").alias("_live")), F.col("ad_partner_id") == F.col("_live"), "left_anti")
    out = unknown.join(latest, F.col("ad_partner_id") == F.col("_pid"), "left")
    return out.select(
        F.col("ad_id").alias("ad_announcement_id"), "ad_partner_id", F.coalesce("_deleted", F.lit(False)).alias("deleted")
    )


def _signature() -> Column:
    def norm(c: str) -> Column:
        return F.array_sort(F.array_distinct(lower_list(c)))

    return F.struct(
        F.col("ad_announcement_id"),
        F.col("has_rule"),
        norm("sex_constraint").alias("sex"),
        F.col("age_constraint").alias("age"),
        norm("country_constraint").alias("country"),
        norm("city_constraint").alias("city"),
    )


def duplicate_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live rules alike up to case, order and repeats of their list values, grouped."""
    rules = inputs.current(spark, data_dir, "rule").withColumn("_sig", F.to_json(_signature()))
    groups = rules.groupBy("_sig").agg(F.min("rule_id").alias("group_id"), F.count("*").alias("group_size"))
    groups = groups.where(F.col("group_size") >= 2)
    return rules.join(groups, "_sig").select("rule_id", "group_id", "group_size")


def duplicate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records delivered more than once into each log, and whether the copies agree.

    Each row is reduced to two hashes of its text before the shuffle; copies agree
    if both hashes do.
    """
    parts = []
    for log in ("client", "rule", "ad", "partner"):
        text = F.to_json(F.struct("key", F.unix_micros("ts").alias("ts"), "seq", "value"))
        rows = inputs.raw(spark, data_dir, log).select("seq", F.xxhash64(text).alias("h1"), F.xxhash64(F.lit(1), text).alias("h2"))
        alike = (F.min("h1") == F.max("h1")) & (F.min("h2") == F.max("h2"))
        per_seq = rows.groupBy("seq").agg(F.count("*").alias("copies"), alike.alias("identical")).where("copies > 1")
        parts.append(per_seq.select(F.lit(log).alias("log"), "seq", "copies", "identical"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def late_records(
    spark: SparkSession, data_dir: str, allowed_lag_seconds: int = 3600, block: int = 1 << 20
) -> DataFrame:
    """Client records written after records whose time is more than the allowed lag past their own.

    ``prior_max`` is the running maximum of ``ts`` over smaller ``seq``. It is
    computed in two levels: within blocks of ``block`` consecutive offsets,
    and across blocks from a per-block summary of one row per block, so no
    task holds the whole log.
    """
    from pyspark.sql import Window

    recs = inputs.clean(spark, data_dir, "client", dedupe=False).select("seq", "key", "ts").distinct()
    recs = recs.withColumn("_blk", F.floor(F.col("seq") / F.lit(block)))
    w_in = Window.partitionBy("_blk").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    recs = recs.withColumn("_max_in", F.max("ts").over(w_in))
    per_blk = recs.groupBy("_blk").agg(F.max("ts").alias("_blk_max"))
    w_blk = Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    prior = per_blk.select("_blk", F.max("_blk_max").over(w_blk).alias("_prev_max"))
    out = recs.join(prior, "_blk", "left").withColumn("prior_max", F.greatest("_max_in", "_prev_max"))
    lag = F.unix_micros("prior_max") - F.unix_micros("ts")
    late = out.where(lag > F.lit(int(allowed_lag_seconds) * 1_000_000))
    return late.select("seq", "key", "ts", F.floor(lag / 1000).cast("long").alias("lag_ms"))
