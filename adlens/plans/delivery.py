"""Handing matches to the partners whose ads they show."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions.keys import match_key
from adlens.operators.joins import lookup_join, settle
from adlens.operators.views import complete_batches
from adlens.plans import inputs
from adlens.plans.matching import ad_matches
from adlens.schemas import MATCH_COLUMNS
from adlens.session import new_run_dir
from adlens.sources.avro_files import AVRO
from adlens.sources.sinks import write_table
from adlens.streaming.jobs import feed_rows, feed_schema

WRITES_AT_ONCE = 16
MATCHES_PER_FILE = 200_000
AD_FIELDS = ["ad_announcement_id", "announcement_name", "announcement_text", "announcement_category", "ad_partner_id"]


def _folder(partner_id: str) -> Column:
    """A partner's folder name: its id, or a hexadecimal form where the id has other characters than plain ones."""
    return F.when(F.col(partner_id).rlike("^[A-Za-z0-9-]+$"), F.col(partner_id)).otherwise(F.concat(F.lit("_"), F.hex(partner_id)))


def shown_ads(matches: DataFrame, partners: DataFrame) -> DataFrame:
    """The different ads in ``matches``, numbered by ``ad``, with their live partner's ``partner`` folder, null if there is none.

    ``slices`` tells over how many files the partner's matches are spread.
    """
    live = partners.select(F.col("partner_id").alias("_live")).distinct()
    ads = matches.groupBy(*AD_FIELDS).agg(F.count("*").alias("_n"))
    sizes = ads.groupBy("ad_partner_id").agg(F.sum("_n").alias("_n")).join(live, F.col("ad_partner_id") == F.col("_live"))
    slices = sizes.select("_live", (F.floor(F.col("_n") / MATCHES_PER_FILE) + 1).alias("slices"))
    known = ads.join(slices, F.col("ad_partner_id") == F.col("_live"), "left")
    return settle(known.select(F.monotonically_increasing_id().alias("ad"), *AD_FIELDS, _folder("_live").alias("partner"), "slices", "_n"))


def matches_once(matches: DataFrame, ads: DataFrame, delivered: bool) -> DataFrame:
    """Each match to be delivered, or else set aside, once; ``ad`` is the number of its ad in ``ads``."""
    wanted = ads.where(F.col("partner").isNotNull() == F.lit(delivered))
    wanted = wanted.select("ad", "partner", "slices", *[F.col(c).alias(f"_{c}") for c in AD_FIELDS])
    found = lookup_join(matches, wanted, [(c, f"_{c}", True) for c in AD_FIELDS], salt_by=["seq", "rule_id"])
    slice_of = F.pmod(F.xxhash64("seq"), F.col("slices")).alias("_slice")
    ids = found.select("partner", slice_of, "ad", "client_id", "rule_id", "ts", "seq")
    if delivered:
        files = (ads.agg(F.sum("_n")).first()[0] or 0) // MATCHES_PER_FILE
        ids = ids.repartition(max(files, matches.sparkSession.sparkContext.defaultParallelism), "partner", "_slice")
    return ids.distinct()


def deliver_matches(matches: DataFrame, partners: DataFrame, out_dir: str) -> int:
    """Write a match log of its own for each live partner, and set aside the matches of no live partner.

    Deliveries are Avro records under the service's field names, in
    ``<out_dir>/deliveries/batch_id=<n>/partner=<id>``; a partner without matches gets an
    empty one. The others go to ``<out_dir>/set_aside/batch_id=<n>``. Every run writes a
    whole new batch, which takes the place of the one before; returns its number.
    ``matches`` is read several times and should be a stored table.

    Matches move between tasks once, with a number in place of their ad's texts.
    """
    spark = matches.sparkSession
    number = max(complete_batches(spark, f"{out_dir}/deliveries"), default=-1) + 1
    target = f"{out_dir}/deliveries/batch_id={number}"
    ads = shown_ads(matches, partners)
    texts = ads.select(F.col("ad").alias("_ad"), *AD_FIELDS)

    def whole(delivered: bool) -> DataFrame:
        ids = matches_once(matches, ads, delivered)
        return lookup_join(ids, texts, [("ad", "_ad", False)], salt_by=["seq", "rule_id"]).withColumn("match_key", match_key())

    write_table(whole(delivered=False).select(*MATCH_COLUMNS), f"{out_dir}/set_aside/batch_id={number}")

    idle = partners.join(ads.select("ad_partner_id").distinct(), F.col("partner_id") == F.col("ad_partner_id"), "left_anti")
    nothing = spark.createDataFrame([], feed_schema()).coalesce(1)
    folders = [row["folder"] for row in idle.select(_folder("partner_id").alias("folder")).distinct().collect()]  # one short name a partner
    with ThreadPoolExecutor(WRITES_AT_ONCE) as pool:
        list(pool.map(lambda folder: nothing.write.format(AVRO).save(f"{target}/partner={folder}"), folders))
    records = feed_rows(whole(delivered=True), "partner")
    # Records of one ad lie side by side, so that its texts take little room.
    records = records.sortWithinPartitions("partner", "adAnnouncementId")
    records.write.mode("append").partitionBy("partner").option("compression", "deflate").format(AVRO).save(target)
    return number


def read_deliveries(spark: SparkSession, out_dir: str) -> DataFrame:
    """All records of the newest deliveries, with the ``partner`` folder that each is in."""
    newest = complete_batches(spark, f"{out_dir}/deliveries")[-1]
    return spark.read.schema(f"{feed_schema()}, partner string").format(AVRO).load(f"{out_dir}/deliveries/batch_id={newest}")


def partner_match_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every live partner's matches as Avro records, read back from the deliveries."""
    out = new_run_dir(spark, "partner_match_delivery")
    deliver_matches(ad_matches(spark, data_dir), inputs.current(spark, data_dir, "partner"), out)
    return read_deliveries(spark, out).drop("partner")
