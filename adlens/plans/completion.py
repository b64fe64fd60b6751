"""Client profiles completed from a client's own earlier records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.operators.matching import POINT_COLUMNS, ad_side, attach_ads, rule_side, satisfied_pairs
from adlens.plans import inputs
from adlens.session import new_run_dir
from adlens.sources.sinks import materialize, write_table

ATTRIBUTES = ["name", "sex", "age", "country", "city"]


def completed_clients(clean: DataFrame) -> DataFrame:
    """Live clients with each attribute as it was last known since the client's last deletion.

    One aggregation keeps the latest value of each attribute and the latest tombstone.
    A latest value from before the tombstone means that none came after it. The stored
    attributes of the latest record are kept beside them as ``last``.
    """
    at = F.struct("ts", "seq")
    latest = [
        F.max(F.when(F.col(a).isNotNull(), F.struct("ts", "seq", F.col(a).alias("value")))).alias(f"_{a}") for a in ATTRIBUTES
    ]
    per_client = clean.groupBy("client_id").agg(
        F.max(F.struct("ts", "seq", "deleted", "has_details", *ATTRIBUTES)).alias("last"),
        F.max(F.when(F.col("deleted"), at)).alias("_end"),
        F.max(F.when(F.col("has_details"), at)).alias("_details"),
        *latest,
    )

    def since_end(seen: str):
        return F.col("_end").isNull() | (F.struct(F.col(f"{seen}.ts"), F.col(f"{seen}.seq")) > F.col("_end"))

    known = [F.when(since_end(f"_{a}"), F.col(f"_{a}.value")).alias(a) for a in ATTRIBUTES]
    details = (F.col("_details").isNotNull() & since_end("_details")).alias("has_details")
    return per_client.where(~F.col("last.deleted")).select("client_id", details, *known, "last")


def ads_per_client(points: DataFrame, rules: DataFrame, ads: DataFrame) -> DataFrame:
    """How many distinct ads each client may see."""
    pairs = satisfied_pairs(points, rule_side(rules, timed=False))
    seen = attach_ads(pairs, ad_side(ads, timed=False).select("a_id"))
    return seen.groupBy("client_id").agg(F.count_distinct("ad_announcement_id").alias("ads"))


def complete_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live clients with completed profiles, and how many ads they may see before and after.

    Writes the completed client table, which only clients whose profile changed need to
    be matched with again.
    """
    clients = materialize(spark, completed_clients(inputs.clean(spark, data_dir, "client", dedupe=False)), "completed_clients")
    rules, ads = inputs.current(spark, data_dir, "rule"), inputs.current(spark, data_dir, "ad")
    stored = clients.select("client_id", *[F.col(f"last.{c}").alias(c) for c in POINT_COLUMNS if c != "client_id"])
    before = ads_per_client(stored, rules, ads).select("client_id", F.col("ads").alias("_before"))
    targeted = [c for c in POINT_COLUMNS if c != "client_id"]
    changed = clients.where(~F.struct(*targeted).eqNullSafe(F.struct(*[F.col(f"last.{c}").alias(c) for c in targeted])))
    after = ads_per_client(changed.select(*POINT_COLUMNS), rules, ads).select("client_id", F.col("ads").alias("_after"))
    joined = clients.join(before, "client_id", "left").join(changed.select("client_id", F.lit(True).alias("_changed")), "client_id", "left")
    joined = joined.join(after, "client_id", "left")
    ads_before = F.coalesce("_before", F.lit(0))
    ads_after = F.when(F.col("_changed"), F.coalesce("_after", F.lit(0))).otherwise(ads_before)
    out = joined.select("client_id", *ATTRIBUTES, ads_before.alias("ads_before"), ads_after.alias("ads_after"))
    target = new_run_dir(spark, "complete_profiles")
    write_table(out, target)
    return spark.read.parquet(target)
