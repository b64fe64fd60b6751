"""Allowing and blocking URLs by pattern rules, looked up by their rarest token.

A rule is matched at the start of a host or of any of its subdomains, and goes
on into the path; ``*`` stands for any characters. So ``example.net/en/`` fits
every page below ``/en/`` on ``example.net`` and ``www.example.net``.

A rule between two ``^`` is matched anywhere in a host, as whole words between dots
and hyphens: ``^bets^`` fits ``www.free-bets.example.com``, not ``alphabets.example.com``.

A list can hold far more rules than any URL could be tried against. Each rule is
therefore indexed by one token that must be in every URL it fits: of these, the
one found in the fewest URLs. A URL looks up its own tokens and runs the regular
expressions of the rules found there, no others. Rules without such a token are
tried on every URL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.llm.common import UPPER, lower_ascii
from adlens.operators.joins import fits_broadcast

TOKEN = "[a-z0-9]+"
# Within a rule, only tokens with a literal separator on both sides are whole tokens of the URL.
WHOLE_TOKEN = "(?<![a-z0-9*])[a-z0-9]+(?=[^a-z0-9*])"
HOST_WORDS = r"^\^[^/^*]+\^\z"
ANY_URL = ""

# Words that hosts are named for when they sell or advertise instead of publishing prose.
SPAM_WORDS = (
    *("ads", "adserver", "adservers", "adservice", "advert", "adverts", "advertising", "banner", "banners"),
    *("affiliate", "affiliates", "clickbait", "doubleclick", "popunder", "popup", "popups"),
    *("baccarat", "bet", "bets", "betting", "blackjack", "bookmaker", "bookmakers", "casino", "casinos", "gambling"),
    *("jackpot", "jackpots", "lottery", "lotto", "poker", "roulette", "slots", "sportsbook", "wager", "wagers"),
    *("cialis", "levitra", "pills", "tramadol", "viagra", "xanax"),
    *("camgirls", "escorts", "porn", "porno", "xxx"),
    *("backlinks", "free-money", "linkfarm", "payday", "replica-watches", "spam", "warez"),
)
# Those hosts, and paths that hold listings or adverts.
SPAM_PATTERNS = (*[f"^{word}^" for word in SPAM_WORDS], "*/ads/", "*/banner/", "*/affiliate/", "*/cgi-bin/")

RULE_SCHEMA = "rule string, action string, site boolean"
MAX_BROADCAST_RULES = 1_000_000


def rules_table(spark: SparkSession, site_rules, patterns=SPAM_PATTERNS) -> DataFrame:
    """Rules as a table: ``(action, rule)`` pairs set for sites, and general patterns that block."""
    rows = [(rule, action, True) for action, rule in site_rules] + [(p, "block", False) for p in patterns]
    return spark.createDataFrame(rows, RULE_SCHEMA)


def url_host(url: Column) -> Column:
    """What lies between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, with A-Z in lower case."""
    return lower_ascii(F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://([^/?#]*)", 1))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://[^/?#]*([^?#]*)", 1)


def compile_rules(rules: DataFrame) -> DataFrame:
    """Add each rule's regular expression and the tokens that every URL it fits must have."""
    literal = F.regexp_replace("rule", r"\\E", r"\\E\\\\E\\Q")
    body = F.regexp_replace(literal, r"\*", r"\\E(?s:.*)\\Q")
    start = F.concat(F.lit(r"^(?:[^/]*\.)?\Q"), body, F.lit(r"\E"))
    words = F.concat(F.lit(r"^(?:[^/]*[.-])?\Q"), F.btrim(body, F.lit("^")), F.lit(r"\E(?:[.:/-]|\z)"))
    return rules.where(F.col("rule").isNotNull()).select(
        "rule",
        "action",
        "site",
        F.when(F.rlike("rule", F.lit(HOST_WORDS)), words).otherwise(start).alias("regex"),
        F.regexp_extract_all(lower_ascii(F.col("rule")), F.lit(WHOLE_TOKEN), F.lit(0)).alias("tokens"),
    )


def _url_tokens(address: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.translate(address, UPPER, UPPER.lower()), F.lit(TOKEN), F.lit(0)))


def _bounded(rules: DataFrame) -> DataFrame:
    """Rules marked for broadcast if they are few enough."""
    return F.broadcast(rules) if fits_broadcast(rules, MAX_BROADCAST_RULES) else rules


def index_rules(rules: DataFrame, addresses: DataFrame) -> DataFrame:
    """Index compiled rules by the token that the fewest ``addresses`` have."""
    tokens = rules.select(F.explode("tokens").alias("token")).distinct()
    seen = addresses.select(F.explode(_url_tokens(F.col("address"))).alias("token"))
    counts = seen.join(_bounded(tokens), "token", "left_semi").groupBy("token").agg(F.count(F.lit(1)).alias("urls"))
    of_rule = rules.withColumn("token", F.explode_outer("tokens")).join(counts, "token", "left")
    rarest = F.min(F.struct(F.coalesce("urls", F.lit(0)).alias("urls"), "token"))["token"]
    indexed = of_rule.groupBy("rule", "action", "site", "regex").agg(rarest.alias("token"))
    return indexed.withColumn("token", F.coalesce("token", F.lit(ANY_URL)))


def judge_urls(pages: DataFrame, rules: DataFrame, key: str = "page_id", url: str = "url") -> DataFrame:
    """Allow or block each URL.

    Returns ``page_id, host, path, rule, verdict, pattern``. The longest site rule that fits
    decides and is named in ``rule``. Where none fits, a fitting pattern blocks and is
    named in ``pattern``, and all else is allowed.

    - A null URL, and one without ``://``, has an empty host and path.
    - Rows that repeat an id and its URL give one row; null ids are kept.
    - An empty rule table allows everything.
    """
    u = F.col(url).cast("string")
    urls = pages.select(F.col(key).alias("page_id"), url_host(u).alias("host"), url_path(u).alias("path"))
    urls = urls.withColumn("address", F.concat("host", "path"))
    index = _bounded(index_rules(compile_rules(rules), urls).withColumnRenamed("token", "_token"))

    looked_up = urls.withColumn("_look", F.explode(F.array_union(F.array(F.lit(ANY_URL)), _url_tokens(F.col("address")))))
    tried = looked_up.join(index, F.col("_look") == F.col("_token"), "left")
    fits = F.col("regex").isNotNull() & F.rlike("address", F.col("regex"))
    best = F.max(F.when(fits, F.struct("site", F.length("rule").alias("length"), "rule", "action")))
    judged = tried.groupBy("page_id", "host", "path").agg(best.alias("best"))
    return judged.select(
        "page_id",
        "host",
        "path",
        F.when(F.col("best.site"), F.col("best.rule")).alias("rule"),
        F.coalesce("best.action", F.lit("allow")).alias("verdict"),
        F.when(~F.col("best.site"), F.col("best.rule")).alias("pattern"),
    )
