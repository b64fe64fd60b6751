"""Reports over matches and current state: audiences, funnels, daily activity and reach.

Reports over the replay aggregate the match rows directly; every aggregation
pre-aggregates map-side, so a hot client, ad or partner is reduced before the
shuffle. Audience counts over current state never form the full client x rule
product: live clients are first reduced to a histogram of distinct targeting
profiles, which is what the rules are matched against.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions.constraints import age_ok, city_ok, country_ok, lower_list, rule_satisfied, sex_ok
from adlens.functions.keys import match_key, utc_day
from adlens.operators.joins import lookup_join
from adlens.operators.state import bucket_seconds_for, with_previous
from adlens.operators.matching import POINT_COLUMNS, ad_side, attach_ads, rule_side, satisfied_pairs
from adlens.plans import inputs
from adlens.session import work_root
from adlens.plans.matching import match_ids, match_pings, snapshot_matches, with_partners
from adlens.plans.reference_sql import (
    SNAPSHOT_MATCHES,
    MATCH_KEY_SQL,
    TIMED_MATCHES,
    UTC_DAY,
    current_cte,
    check_sql,
    lc,
    rule_cols,
    satisfied_sql,
    snapshot_with,
    timed_with,
    valid_cte,
    with_ctes,
)
from adlens.sources.sinks import materialize

# Sketch size of the distinct-count estimates: 2^14 buckets, about 0.8% relative error.
HLL_LG_K = 14

CLIENTS_PER_TASK = 20_000


# ---------------------------------------------------------------- reference SQL

_VERDICTS = (
    "verdicts AS (SELECT c.key AS client_id, r.key AS rule_id, "
    f"{check_sql('r', 'c', 'city')} AS city_ok, {check_sql('r', 'c', 'country')} AS country_ok, "
    f"{check_sql('r', 'c', 'sex')} AS sex_ok, {check_sql('r', 'c', 'age')} AS age_ok, "
    f"{satisfied_sql('r', 'c')} AS satisfied, r.value.ad_announcement_id AS ad_announcement_id "
    "FROM cur_client c CROSS JOIN cur_rule r)"
)
_CURRENT = [valid_cte("client"), valid_cte("rule"), current_cte("client"), current_cte("rule")]

# DuckDB SQL stating what the jobs below return.
CONSTRAINT_VERDICTS_SQL = with_ctes(*_CURRENT, _VERDICTS) + (
    "SELECT client_id, rule_id, city_ok, country_ok, sex_ok, age_ok, satisfied FROM verdicts"
)
ELIGIBLE_PAIRS_SQL = with_ctes(*_CURRENT, _VERDICTS) + (
    "SELECT client_id, rule_id, ad_announcement_id FROM verdicts WHERE satisfied"
)
RULE_FUNNEL_SQL = with_ctes(*_CURRENT, _VERDICTS) + (
    "SELECT r.key AS rule_id, (SELECT count(*) FROM cur_client) AS clients, "
    "coalesce(sum(city_ok::INT), 0) AS pass_city, coalesce(sum(country_ok::INT), 0) AS pass_country, "
    "coalesce(sum(sex_ok::INT), 0) AS pass_sex, coalesce(sum(age_ok::INT), 0) AS pass_age, "
    "coalesce(sum(satisfied::INT), 0) AS pass_all FROM cur_rule r LEFT JOIN verdicts v ON v.rule_id = r.key "
    "GROUP BY r.key"
)
RULE_REACH_PREVIEW_SQL = with_ctes(valid_cte("client"), current_cte("client")) + (
    "SELECT (SELECT count(*) FROM cur_client) AS reach_clients, "
    "(SELECT count(*) FROM v_client WHERE value IS NOT NULL) AS reach_pings"
)
RULE_CHANGE_IMPACT_SQL = with_ctes(
    valid_cte("client"),
    valid_cte("rule"),
    current_cte("client"),
    "rv AS (SELECT key AS rule_id, seq, ts, value, lag(value) OVER w AS prev_value, lag(seq) OVER w AS prev_seq "
    "FROM v_rule WINDOW w AS (PARTITION BY key ORDER BY ts, seq))",
    "upd AS (SELECT * FROM rv WHERE value IS NOT NULL AND prev_seq IS NOT NULL AND prev_value IS NOT NULL)",
    f"nv AS (SELECT seq, {rule_cols('value')} FROM upd)",
    f"ov AS (SELECT seq, {rule_cols('prev_value')} FROM upd)",
    "ev AS (SELECT u.rule_id, u.seq, u.ts, "
    + satisfied_sql("n", "c")
    + " AS new_ok, "
    + satisfied_sql("o", "c")
    + " AS old_ok FROM upd u JOIN nv n ON n.seq = u.seq JOIN ov o ON o.seq = u.seq LEFT JOIN cur_client c ON true)",
) + (
    "SELECT rule_id, seq, ts, coalesce(sum(old_ok::INT), 0) AS clients_before, "
    "coalesce(sum(new_ok::INT), 0) AS clients_after, coalesce(sum((new_ok AND NOT old_ok)::INT), 0) AS gained, "
    "coalesce(sum((old_ok AND NOT new_ok)::INT), 0) AS lost FROM ev GROUP BY rule_id, seq, ts"
)
AD_AUDIENCE_SIZE_SQL = snapshot_with(
    "nr AS (SELECT value.ad_announcement_id AS ad, count(*) AS n FROM cur_rule GROUP BY 1)",
    "na AS (SELECT ad_announcement_id AS ad, count(DISTINCT client_id) AS n FROM snap GROUP BY 1)",
) + (
    "SELECT a.key AS ad_announcement_id, coalesce(nr.n, 0) AS rules, coalesce(na.n, 0) AS audience FROM cur_ad a "
    "LEFT JOIN nr ON nr.ad = a.key LEFT JOIN na ON na.ad = a.key"
)
CLIENTS_WITHOUT_ADS_SQL = snapshot_with("seen AS (SELECT DISTINCT client_id FROM snap)") + (
    "SELECT c.key AS client_id, c.value.client_details IS NOT NULL AS has_details, "
    "c.value.client_details.country AS country, c.value.client_details.city AS city FROM cur_client c "
    "WHERE c.key NOT IN (SELECT client_id FROM seen)"
)
DEAD_RULES_SQL = snapshot_with(
    "hit AS (SELECT DISTINCT rule_id FROM snap)",
    "reach AS (SELECT r.key AS rule_id, count(c.key) AS n FROM cur_rule r LEFT JOIN cur_client c ON "
    + satisfied_sql("r", "c")
    + " GROUP BY r.key)",
) + (
    "SELECT r.key AS rule_id, r.value.ad_announcement_id AS ad_announcement_id, CASE "
    "WHEN r.value.ad_announcement_id IS NULL THEN 'no_ad' "
    "WHEN r.value.ad_announcement_id NOT IN (SELECT key FROM cur_ad) THEN 'unknown_ad' "
    "WHEN (SELECT n FROM reach x WHERE x.rule_id = r.key) = 0 THEN 'no_audience' END AS reason "
    "FROM cur_rule r WHERE r.key NOT IN (SELECT rule_id FROM hit)"
)
CLIENT_SEGMENTS_SQL = with_ctes(valid_cte("client"), current_cte("client")) + (
    f"SELECT {lc('value.client_details.country')} AS country_lc, {lc('value.client_details.city')} AS city_lc, "
    "count(*) AS clients FROM cur_client GROUP BY 1, 2"
)
RULE_MATCH_COUNTS_SQL = TIMED_MATCHES + (
    "SELECT rule_id, count(*) AS matches, count(DISTINCT client_id) AS clients, "
    "count(DISTINCT ad_announcement_id) AS ads, min(ts) AS first_ts, max(ts) AS last_ts FROM matches GROUP BY rule_id"
)
CLIENT_AD_FREQUENCY_SQL = TIMED_MATCHES + (
    "SELECT client_id, ad_announcement_id, count(DISTINCT seq) AS pings, count(DISTINCT rule_id) AS rules, "
    "min(ts) AS first_ts, max(ts) AS last_ts FROM matches GROUP BY client_id, ad_announcement_id"
)
CATEGORY_DAILY_MATCHES_SQL = TIMED_MATCHES + (
    f"SELECT {lc('announcement_category')} AS category, {UTC_DAY.format(ts='ts')} AS day, count(*) AS matches, "
    "count(DISTINCT client_id) AS clients FROM matches GROUP BY 1, 2"
)
PARTNER_DAILY_REPORT_SQL = TIMED_MATCHES.replace(
    "WITH ", "WITH " + valid_cte("partner") + ",\n" + current_cte("partner") + ",\n", 1
) + (
    f"SELECT m.ad_partner_id, {UTC_DAY.format(ts='m.ts')} AS day, max(p.value.name) AS partner_name, "
    "count(*) AS matches, count(DISTINCT m.client_id) AS clients, count(DISTINCT m.ad_announcement_id) AS ads "
    "FROM matches m LEFT JOIN cur_partner p ON p.key = m.ad_partner_id GROUP BY 1, 2"
)
UNMATCHED_PING_RATE_SQL = timed_with("hit AS (SELECT DISTINCT seq FROM matches)") + (
    f"SELECT {UTC_DAY.format(ts='p.ts')} AS day, count(*) AS pings, count(h.seq) AS matched, "
    "count(h.seq) / count(*) AS rate FROM pings p LEFT JOIN hit h ON h.seq = p.seq GROUP BY 1"
)
MATCH_KEY_COLLISIONS_SQL = timed_with(
    f"keyed AS (SELECT DISTINCT {MATCH_KEY_SQL} AS match_key, client_id, rule_id, ad_announcement_id FROM matches)"
) + "SELECT match_key, count(*) AS triples FROM keyed GROUP BY match_key HAVING count(*) > 1"
TOP_PINGING_CLIENTS_SQL = with_ctes(valid_cte("client")) + (
    "SELECT CAST(rank AS INT) AS rank, client_id, pings FROM (SELECT key AS client_id, count(*) AS pings, "
    "row_number() OVER (ORDER BY count(*) DESC, key) AS rank FROM v_client WHERE value IS NOT NULL GROUP BY key) "
    "WHERE rank <= 100"
)
DAILY_ACTIVITY_SQL = with_ctes(
    valid_cte("client"),
    f"d AS (SELECT *, {UTC_DAY.format(ts='ts')} AS day FROM v_client)",
    "firsts AS (SELECT key, arg_min(day, (ts, seq)) AS day FROM d GROUP BY key)",
    "nc AS (SELECT day, count(*) AS n FROM firsts GROUP BY day)",
) + (
    "SELECT d.day, count(*) FILTER (WHERE value IS NOT NULL) AS pings, "
    "count(DISTINCT key) FILTER (WHERE value IS NOT NULL) AS clients, "
    "count(*) FILTER (WHERE value IS NULL) AS deletions, coalesce(any_value(nc.n), 0) AS new_clients "
    "FROM d LEFT JOIN nc ON nc.day = d.day GROUP BY d.day"
)


RULE_VERSION_REACH_SQL = TIMED_MATCHES + (
    "SELECT rule_id, rule_seq, count(*) AS matches, count(DISTINCT client_id) AS clients, "
    "count(DISTINCT ad_announcement_id) AS ads, min(ts) AS first_ts, max(ts) AS last_ts "
    "FROM matches GROUP BY rule_id, rule_seq"
)
STALE_RULES_SQL = timed_with(
    current_cte("rule"),
    "lm AS (SELECT rule_id, max(ts) AS last_ts FROM matches GROUP BY rule_id)",
    "horizon AS (SELECT max(ts) - INTERVAL 7 DAY AS h FROM pings)",
) + (
    "SELECT r.key AS rule_id, r.value.ad_announcement_id AS ad_announcement_id, lm.last_ts FROM cur_rule r "
    "LEFT JOIN lm ON lm.rule_id = r.key WHERE lm.last_ts IS NULL OR lm.last_ts < (SELECT h FROM horizon)"
)


CLIENT_ELIGIBILITY_CHANGES_SQL = timed_with(
    "prev AS (SELECT seq, ts, client_id, lag(seq) OVER (PARTITION BY client_id ORDER BY ts, seq) AS prev_seq FROM pings)",
    "ads AS (SELECT DISTINCT seq, ad_announcement_id FROM matches)",
) + (
    "SELECT p.seq, p.ts, p.client_id, a.ad_announcement_id, 'gained' AS change FROM prev p JOIN ads a ON a.seq = p.seq "
    "WHERE p.prev_seq IS NOT NULL AND NOT EXISTS (SELECT 1 FROM ads b WHERE b.seq = p.prev_seq "
    "AND b.ad_announcement_id = a.ad_announcement_id) "
    "UNION ALL SELECT p.seq, p.ts, p.client_id, b.ad_announcement_id, 'lost' AS change FROM prev p "
    "JOIN ads b ON b.seq = p.prev_seq WHERE NOT EXISTS (SELECT 1 FROM ads a WHERE a.seq = p.seq "
    "AND a.ad_announcement_id = b.ad_announcement_id)"
)


# ---------------------------------------------------------------- verdicts


def verdict_columns(lowered: bool = False) -> list[Column]:
    """The four checks and the verdict between client columns, ``lowered`` already or not, and lower-cased rule lists."""
    has_rule = F.col("has_rule")
    sex, country, city = [F.col(c) if lowered else F.lower(c) for c in ("sex", "country", "city")]
    return [
        city_ok(has_rule, F.col("r_city"), city).alias("city_ok"),
        country_ok(has_rule, F.col("r_country"), country).alias("country_ok"),
        sex_ok(has_rule, F.col("r_sex"), sex).alias("sex_ok"),
        age_ok(has_rule, F.col("r_age"), F.col("age")).alias("age_ok"),
        rule_satisfied(
            has_rule,
            F.col("has_details"),
            F.col("r_sex"),
            F.col("r_age"),
            F.col("r_country"),
            F.col("r_city"),
            sex,
            F.col("age"),
            country,
            city,
        ).alias("satisfied"),
    ]


def constraint_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every live client against every live rule: the four checks and the verdict.

    The result is by definition the full product of live clients and live
    rules; the rule side is broadcast after a size check. Clients take few bytes
    but have many verdicts, so they are dealt to tasks by their number.
    """
    lowered = [F.lower(c).alias(c) for c in ("sex", "country", "city")]
    clients = inputs.current(spark, data_dir, "client").select("client_id", "has_details", "age", *lowered)
    tasks = max(spark.sparkContext.defaultParallelism, clients.count() // CLIENTS_PER_TASK)
    rules = rule_side(inputs.current(spark, data_dir, "rule"), timed=False)
    # Dealt by client_id itself, Spark could keep the aggregation's few partitions instead.
    pairs = lookup_join(clients.repartition(tasks, F.xxhash64("client_id")), rules, [], None, salt_by=["client_id"])
    return pairs.select("client_id", "rule_id", *verdict_columns(lowered=True))


def eligible_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live (client, rule) pairs whose verdict is true, whatever the rule's ad."""
    clients = inputs.current(spark, data_dir, "client").select(*POINT_COLUMNS)
    rules = rule_side(inputs.current(spark, data_dir, "rule"), timed=False)
    return satisfied_pairs(clients, rules).select("client_id", "rule_id", "ad_announcement_id")


# ---------------------------------------------------------------- profile histograms


def profiles(clients: DataFrame) -> DataFrame:
    """Live clients reduced to distinct targeting profiles with their client count ``n``.

    A profile keeps the attributes lower-cased, which is all a rule can see,
    and gets a deterministic id from its JSON text.
    """
    prof = clients.select(
        "has_details",
        F.lower("sex").alias("sex"),
        "age",
        F.lower("country").alias("country"),
        F.lower("city").alias("city"),
    )
    hist = prof.groupBy("has_details", "sex", "age", "country", "city").agg(F.count("*").alias("n"))
    return hist.withColumn("client_id", F.to_json(F.struct("has_details", "sex", "age", "country", "city")))


def profile_reach(profile_hist: DataFrame, rules: DataFrame) -> DataFrame:
    """Per rule-side row (``rule_id``, ``rule_seq``): the number of clients satisfying it."""
    pairs = satisfied_pairs(profile_hist, rules)
    return pairs.groupBy("rule_id", "rule_seq").agg(F.sum("n").alias("reach"))


def _list_pass(rules: DataFrame, hist: DataFrame, list_col: str, attr: str, total: Column) -> DataFrame:
    """Clients passing one list constraint per rule: all of them for a null list, else the histogram sum."""
    values = rules.where(F.col("has_rule") & F.col(list_col).isNotNull()).select(
        "rule_id", F.explode(F.array_distinct(F.col(list_col))).alias("_v")
    )
    h = hist.where(F.col(attr).isNotNull()).groupBy(attr).agg(F.sum("n").alias("_n"))
    hits = lookup_join(values, h, [("_v", attr, False)], salt_by=["rule_id"])
    summed = hits.groupBy("rule_id").agg(F.sum("_n").alias("_pass"))
    listed = rules.select("rule_id", "clients", (F.col("has_rule") & F.col(list_col).isNotNull()).alias("_listed"))
    out = listed.join(summed, "rule_id", "left")
    return out.select("rule_id", F.when(F.col("_listed"), F.coalesce("_pass", F.lit(0))).otherwise(total).alias("p"))


def rule_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per live rule: live clients, and how many pass each constraint and all of them."""
    # The histogram feeds five branches; it is written once to the checkpoint folder.
    work_root(spark)
    hist = profiles(inputs.current(spark, data_dir, "client")).checkpoint(eager=True)
    rules = rule_side(inputs.current(spark, data_dir, "rule"), timed=False)
    total_row = hist.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("clients"))
    total = F.col("clients")
    base = rules.crossJoin(F.broadcast(total_row))
    parts = {}
    for name, list_col, attr in (("pass_city", "r_city", "city"), ("pass_country", "r_country", "country"), ("pass_sex", "r_sex", "sex")):
        parts[name] = _list_pass(base, hist, list_col, attr, total).withColumnRenamed("p", name)
    ages = hist.where(F.col("age").isNotNull()).groupBy(F.col("age").alias("_age")).agg(F.sum("n").alias("_n"))
    ranged = base.where(F.col("has_rule") & F.col("r_age").isNotNull() & (F.size("r_age") == 2))
    age_hits = lookup_join(
        ranged.select("rule_id", "r_age"),
        ages,
        [],
        F.col("_age").between(F.get(F.col("r_age"), 0), F.get(F.col("r_age"), 1)),
        salt_by=["rule_id"],
    )
    age_sum = age_hits.groupBy("rule_id").agg(F.sum("_n").alias("_pass"))
    ranged_ids = ranged.select("rule_id", F.lit(True).alias("_ranged"))
    pass_age = (
        base.select("rule_id", "clients")
        .join(ranged_ids, "rule_id", "left")
        .join(age_sum, "rule_id", "left")
        .select(
            "rule_id",
            F.when(F.col("_ranged").isNotNull(), F.coalesce("_pass", F.lit(0))).otherwise(F.col("clients")).alias("pass_age"),
        )
    )
    pass_all = profile_reach(hist, rules).select("rule_id", F.col("reach").alias("pass_all"))
    out = base.select("rule_id", "clients")
    for name in ("pass_city", "pass_country", "pass_sex"):
        out = out.join(parts[name], "rule_id", "left")
    out = out.join(pass_age, "rule_id", "left").join(pass_all, "rule_id", "left")
    return out.select(
        "rule_id",
        F.col("clients").cast("long").alias("clients"),
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("pass_city", "pass_country", "pass_sex", "pass_age", "pass_all")],
    )


def candidate_rule(sexes=None, ages=None, countries=None, cities=None, null_rule: bool = False) -> dict:
    """A candidate rule for ``rule_reach_preview``; ``null_rule`` stands for a null rule struct."""
    return {"null_rule": null_rule, "sex": sexes, "age": ages, "country": countries, "city": cities}


def _literal_list(values, element_type: str) -> Column:
    if values is None:
        return F.lit(None).cast(f"array<{element_type}>")
    return F.array(*[F.lit(v).cast(element_type) for v in values]).cast(f"array<{element_type}>")


def rule_reach(clients: DataFrame, pings: DataFrame, rule: dict | None) -> DataFrame:
    """Live clients and past pings a candidate rule would reach, in one row."""
    null_rule = rule is None or rule.get("null_rule", False)
    r = rule or {}
    has_rule = F.lit(not null_rule)
    r_sex = lower_list(_literal_list(r.get("sex"), "string"))
    r_age = _literal_list(r.get("age"), "int")
    r_country = lower_list(_literal_list(r.get("country"), "string"))
    r_city = lower_list(_literal_list(r.get("city"), "string"))

    def hits(df: DataFrame) -> Column:
        ok = rule_satisfied(
            has_rule,
            F.col("has_details"),
            r_sex,
            r_age,
            r_country,
            r_city,
            F.lower("sex"),
            F.col("age"),
            F.lower("country"),
            F.lower("city"),
        )
        return F.sum(F.when(ok, 1).otherwise(0)).cast("long")

    reach_clients = clients.agg(F.coalesce(hits(clients), F.lit(0)).alias("reach_clients"))
    reach_pings = pings.agg(F.coalesce(hits(pings), F.lit(0)).alias("reach_pings"))
    return reach_clients.crossJoin(reach_pings)


def rule_reach_preview(spark: SparkSession, data_dir: str, rule: dict | None = None) -> DataFrame:
    """How many live clients and past pings a candidate rule would reach (default: a null rule)."""
    return rule_reach(inputs.current(spark, data_dir, "client"), inputs.pings(spark, data_dir), rule)


def rule_updates(rule_clean: DataFrame) -> DataFrame:
    """Rule records whose preceding record of the same rule exists and is live, with that predecessor."""
    from pyspark.sql import Window

    w = Window.partitionBy("rule_id").orderBy("ts", "seq")
    cols = ["has_rule", "ad_announcement_id", "sex_constraint", "age_constraint", "country_constraint", "city_constraint"]
    prev = rule_clean.select(
        "rule_id",
        "seq",
        "ts",
        "deleted",
        *cols,
        F.lag("deleted").over(w).alias("prev_deleted"),
        F.lag("seq").over(w).alias("prev_seq"),
        *[F.lag(c).over(w).alias(f"prev_{c}") for c in cols],
    )
    return prev.where(~F.col("deleted") & F.col("prev_deleted").isNotNull() & ~F.col("prev_deleted"))


def rule_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each rule update, the live audience before and after it, and who was gained or lost."""
    updates = rule_updates(inputs.clean(spark, data_dir, "rule"))
    hist = profiles(inputs.current(spark, data_dir, "client"))

    def side(prefix: str) -> DataFrame:
        return updates.select(
            "rule_id",
            F.col("seq"),
            F.col(f"{prefix}has_rule").alias("has_rule"),
            F.col(f"{prefix}ad_announcement_id").alias("ad_announcement_id"),
            lower_list(f"{prefix}sex_constraint").alias("r_sex"),
            F.col(f"{prefix}age_constraint").alias("r_age"),
            lower_list(f"{prefix}country_constraint").alias("r_country"),
            lower_list(f"{prefix}city_constraint").alias("r_city"),
        ).withColumnRenamed("seq", "rule_seq")

    new = satisfied_pairs(hist, side("")).select("rule_seq", "client_id", "n", F.lit(True).alias("new_ok"))
    old = satisfied_pairs(hist, side("prev_")).select(
        F.col("rule_seq").alias("o_seq"), F.col("client_id").alias("o_client"), F.col("n").alias("o_n"), F.lit(True).alias("old_ok")
    )
    both = new.join(old, (F.col("rule_seq") == F.col("o_seq")) & (F.col("client_id") == F.col("o_client")), "full")
    n = F.coalesce("n", "o_n")
    agg = both.groupBy(F.coalesce("rule_seq", "o_seq").alias("u_seq")).agg(
        F.sum(F.when(F.col("old_ok"), n).otherwise(0)).alias("clients_before"),
        F.sum(F.when(F.col("new_ok"), n).otherwise(0)).alias("clients_after"),
        F.sum(F.when(F.col("new_ok") & F.col("old_ok").isNull(), n).otherwise(0)).alias("gained"),
        F.sum(F.when(F.col("old_ok") & F.col("new_ok").isNull(), n).otherwise(0)).alias("lost"),
    )
    out = updates.select("rule_id", "seq", "ts").join(agg, F.col("seq") == F.col("u_seq"), "left")
    return out.select(
        "rule_id",
        "seq",
        "ts",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("clients_before", "clients_after", "gained", "lost")],
    )


# ---------------------------------------------------------------- current audiences


def ad_audience_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per live ad: its live rules and the distinct live clients that may see it now."""
    ads = inputs.current(spark, data_dir, "ad").select(F.col("ad_id").alias("ad_announcement_id"))
    rules = inputs.current(spark, data_dir, "rule").groupBy("ad_announcement_id").agg(F.count("*").alias("rules"))
    audience = (
        snapshot_matches(spark, data_dir)
        .groupBy("ad_announcement_id")
        .agg(F.countDistinct("client_id").alias("audience"))
    )
    out = ads.join(rules, "ad_announcement_id", "left").join(audience, "ad_announcement_id", "left")
    return out.select(
        "ad_announcement_id",
        F.coalesce("rules", F.lit(0)).cast("long").alias("rules"),
        F.coalesce("audience", F.lit(0)).cast("long").alias("audience"),
    )


def clients_without_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live clients eligible for no ad at all."""
    clients = inputs.current(spark, data_dir, "client")
    seen = snapshot_matches(spark, data_dir).select("client_id")
    return clients.join(seen, "client_id", "left_anti").select("client_id", "has_details", "country", "city")


def dead_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live rules that reach nobody now, with the first reason why."""
    rules = inputs.current(spark, data_dir, "rule")
    hit = snapshot_matches(spark, data_dir).select("rule_id").distinct()
    dead = rules.join(hit, "rule_id", "left_anti")
    live_ads = inputs.current(spark, data_dir, "ad").select(F.col("ad_id").alias("_ad"), F.lit(True).alias("_live"))
    reach = profile_reach(profiles(inputs.current(spark, data_dir, "client")), rule_side(dead, timed=False))
    out = dead.join(live_ads, F.col("ad_announcement_id") == F.col("_ad"), "left").join(
        reach.select(F.col("rule_id").alias("_rid"), "reach"), F.col("rule_id") == F.col("_rid"), "left"
    )
    reason = (
        F.when(F.col("ad_announcement_id").isNull(), F.lit("no_ad"))
        .when(F.col("_live").isNull(), F.lit("unknown_ad"))
        .when(F.coalesce("reach", F.lit(0)) == 0, F.lit("no_audience"))
    )
    return out.select("rule_id", "ad_announcement_id", reason.alias("reason")).where(F.col("reason").isNotNull())


def client_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live clients counted per lower-cased (country, city), as rules would compare them."""
    clients = inputs.current(spark, data_dir, "client")
    return clients.groupBy(F.lower("country").alias("country_lc"), F.lower("city").alias("city_lc")).agg(
        F.count("*").alias("clients")
    )


# ---------------------------------------------------------------- history of matches


def rule_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rule over the history: matches, distinct clients and ads, first and last match time."""
    return match_pings(spark, data_dir).groupBy("rule_id").agg(
        F.count("*").alias("matches"),
        F.countDistinct("client_id").alias("clients"),
        F.countDistinct("ad_announcement_id").alias("ads"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def rule_version_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rule version: matches, distinct clients and ads while it was in force, to compare versions."""
    pairs = satisfied_pairs(
        inputs.pings(spark, data_dir), rule_side(inputs.versions(spark, data_dir, "rule"), timed=True), at="ts"
    )
    matched = attach_ads(pairs, ad_side(inputs.versions(spark, data_dir, "ad"), timed=True), at="ts")
    return matched.groupBy("rule_id", "rule_seq").agg(
        F.count("*").alias("matches"),
        F.countDistinct("client_id").alias("clients"),
        F.countDistinct("ad_announcement_id").alias("ads"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def stale_rules(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Live rules whose last match is more than ``days`` before the last ping, or that never matched."""
    last = match_pings(spark, data_dir).groupBy(F.col("rule_id").alias("m_rule")).agg(F.max("ts").alias("last_ts"))
    horizon = inputs.pings(spark, data_dir).agg(
        (F.max("ts") - F.expr(f"INTERVAL {int(days)} DAYS")).alias("_horizon")
    )
    rules = inputs.current(spark, data_dir, "rule").select("rule_id", "ad_announcement_id")
    out = rules.join(last, F.col("rule_id") == F.col("m_rule"), "left").crossJoin(F.broadcast(horizon))
    stale = F.col("last_ts").isNull() | (F.col("last_ts") < F.col("_horizon"))
    return out.where(stale).select("rule_id", "ad_announcement_id", "last_ts")


def eligibility_changes(pings: DataFrame, matches: DataFrame) -> DataFrame:
    """Ads gained and lost by each ping against the same client's previous ping."""
    ads = matches.groupBy(F.col("seq").alias("a_seq")).agg(F.collect_set("ad_announcement_id").alias("ads"))
    times = pings.select("seq", "ts", "client_id")
    ordered = with_previous(times, "client_id", bucket_seconds_for(times, "client_id")).where(F.col("prev_seq").isNotNull())
    now = ordered.join(ads, F.col("seq") == F.col("a_seq"), "left").select(
        "seq", "ts", "client_id", "prev_seq", F.coalesce("ads", F.array().cast("array<string>")).alias("now_ads")
    )
    before = ads.select(F.col("a_seq").alias("p_seq"), F.col("ads").alias("prev_ads"))
    both = now.join(before, F.col("prev_seq") == F.col("p_seq"), "left").withColumn(
        "prev_ads", F.coalesce("prev_ads", F.array().cast("array<string>"))
    )
    gained = both.select("seq", "ts", "client_id", F.explode(F.array_except("now_ads", "prev_ads")).alias("ad_announcement_id"), F.lit("gained").alias("change"))
    lost = both.select("seq", "ts", "client_id", F.explode(F.array_except("prev_ads", "now_ads")).alias("ad_announcement_id"), F.lit("lost").alias("change"))
    return gained.unionByName(lost)


def client_eligibility_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each ping after a client's first, the ads it gained and lost against the previous ping."""
    return eligibility_changes(inputs.pings(spark, data_dir), match_pings(spark, data_dir))


def client_ad_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (client, ad): distinct pings and rules through which the client became eligible.

    A ping's matches lie in one task, so they are first reduced to one row per ad with the
    set of its rules. A client meets few different sets, however many pings it sends.
    """
    shown = match_ids(spark, data_dir).groupBy("seq", "ts", "client_id", "ad_announcement_id")
    per_ping = shown.agg(F.array_sort(F.collect_set("rule_id")).alias("_rules"))
    return per_ping.groupBy("client_id", "ad_announcement_id").agg(
        F.count("*").alias("pings"),
        F.size(F.array_distinct(F.flatten(F.collect_set("_rules")))).cast("long").alias("rules"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def category_daily_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily matches per ad category, category spellings merged by lower-casing."""
    m = match_pings(spark, data_dir)
    return m.groupBy(F.lower("announcement_category").alias("category"), utc_day("ts").alias("day")).agg(
        F.count("*").alias("matches"), F.countDistinct("client_id").alias("clients")
    )


def partner_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily matches, distinct clients and distinct ads per ad partner, with its current name."""
    m = with_partners(match_pings(spark, data_dir), inputs.current(spark, data_dir, "partner"))
    return m.groupBy("ad_partner_id", utc_day("ts").alias("day")).agg(
        F.first("partner_name", ignorenulls=True).alias("partner_name"),
        F.count("*").alias("matches"),
        F.countDistinct("client_id").alias("clients"),
        F.countDistinct("ad_announcement_id").alias("ads"),
    )


def unmatched_ping_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day: pings, pings with at least one match, and their share."""
    # Pings and their matches meet in one aggregation on seq instead of a join.
    pings = inputs.pings(spark, data_dir).select("seq", "ts", F.lit(0).alias("hit"))
    hits = match_pings(spark, data_dir).select("seq", "ts", F.lit(1).alias("hit"))
    per_ping = pings.unionByName(hits).groupBy("seq").agg(F.max("ts").alias("ts"), F.max("hit").alias("hit"))
    daily = per_ping.groupBy(utc_day("ts").alias("day")).agg(
        F.count("*").alias("pings"), F.sum("hit").cast("long").alias("matched")
    )
    return daily.withColumn("rate", F.col("matched") / F.col("pings"))


def _estimate(col: str) -> Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), HLL_LG_K)).cast("double")


def ad_audience_size_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ad over the history: exact matches and a sketch estimate of distinct clients."""
    return match_pings(spark, data_dir).groupBy("ad_announcement_id").agg(
        F.count("*").alias("matches"), _estimate("client_id").alias("clients_estimate")
    )


def partner_reach_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ad partner and UTC day: exact matches and a sketch estimate of distinct clients."""
    return match_pings(spark, data_dir).groupBy("ad_partner_id", utc_day("ts").alias("day")).agg(
        F.count("*").alias("matches"), _estimate("client_id").alias("clients_estimate")
    )


def match_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match keys that stand for more than one (client, rule, ad) triple.

    The key follows from the triple, so only triples are told apart and the key is made once for each.
    """
    triples = match_ids(spark, data_dir).select("client_id", "rule_id", "ad_announcement_id").distinct()
    return triples.groupBy(match_key().alias("match_key")).agg(F.count("*").alias("triples")).where(F.col("triples") > 1)


# ---------------------------------------------------------------- client log activity


def top_pinging_clients(spark: SparkSession, data_dir: str, top: int = 100) -> DataFrame:
    """The ``top`` clients with the most pings, ties broken by client id."""
    from pyspark.sql import Window

    counts = inputs.pings(spark, data_dir).groupBy("client_id").agg(F.count("*").alias("pings"))
    best = counts.orderBy(F.desc("pings"), F.asc("client_id")).limit(top)
    w = Window.orderBy(F.desc("pings"), F.asc("client_id"))
    return best.select(F.row_number().over(w).cast("int").alias("rank"), "client_id", "pings")


def daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day: pings, active clients, deletions and first-seen clients."""
    records = inputs.clean(spark, data_dir, "client", dedupe=False).select("client_id", "ts", "seq", "deleted").distinct()
    records = records.withColumn("day", utc_day("ts"))
    daily = records.groupBy("day").agg(
        F.sum(F.when(~F.col("deleted"), 1).otherwise(0)).cast("long").alias("pings"),
        F.countDistinct(F.when(~F.col("deleted"), F.col("client_id"))).alias("clients"),
        F.sum(F.when(F.col("deleted"), 1).otherwise(0)).cast("long").alias("deletions"),
    )
    first = records.groupBy("client_id").agg(F.min(F.struct("ts", "seq")).alias("_first"))
    new = first.groupBy(utc_day("_first.ts").alias("n_day")).agg(F.count("*").alias("new_clients"))
    out = daily.join(new, F.col("day") == F.col("n_day"), "left")
    return out.select("day", "pings", "clients", "deletions", F.coalesce("new_clients", F.lit(0)).cast("long").alias("new_clients"))


# ---------------------------------------------------------------- audience overlap

AD_AUDIENCE_OVERLAP_SQL = SNAPSHOT_MATCHES + (
    ", seen AS (SELECT DISTINCT ad_announcement_id AS ad, client_id FROM snap), "
    "sizes AS (SELECT ad, count(*) AS n FROM seen GROUP BY ad), "
    "pairs AS (SELECT a.ad AS ad_a, b.ad AS ad_b, count(*) AS shared FROM seen a JOIN seen b "
    "ON a.client_id = b.client_id AND a.ad < b.ad GROUP BY a.ad, b.ad) "
    "SELECT ad_a, ad_b, x.n AS audience_a, y.n AS audience_b, shared, shared / (x.n + y.n - shared) AS jaccard "
    "FROM pairs JOIN sizes x ON x.ad = ad_a JOIN sizes y ON y.ad = ad_b"
)


def ad_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many current clients each two ads share, to find ads that compete for the same people.

    Many clients may see the same ads, so clients are first counted by their set
    of ads, and only distinct sets are taken apart into pairs.
    """
    per_client = snapshot_matches(spark, data_dir).groupBy("client_id")
    ads = per_client.agg(F.array_sort(F.collect_set("ad_announcement_id")).alias("ads"))
    sets = materialize(spark, ads.groupBy("ads").agg(F.count("*").alias("clients")), "audience_sets")
    sizes = sets.select(F.explode("ads").alias("ad"), "clients").groupBy("ad").agg(F.sum("clients").alias("n"))
    first = sets.select("ads", "clients", F.posexplode("ads").alias("pos", "ad_a"))
    later = F.explode(F.expr("slice(ads, pos + 2, size(ads))")).alias("ad_b")
    shared = first.select("clients", "ad_a", later).groupBy("ad_a", "ad_b").agg(F.sum("clients").alias("shared"))
    out = shared.join(sizes.select(F.col("ad").alias("ad_a"), F.col("n").alias("audience_a")), "ad_a")
    out = out.join(sizes.select(F.col("ad").alias("ad_b"), F.col("n").alias("audience_b")), "ad_b")
    jaccard = F.col("shared") / (F.col("audience_a") + F.col("audience_b") - F.col("shared"))
    return out.select("ad_a", "ad_b", "audience_a", "audience_b", "shared", jaccard.alias("jaccard"))
