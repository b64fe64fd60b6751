"""Fixed schemas of the four changelogs and the column layout of their clean forms.

Every changelog shares one envelope: ``key``, ``ts``, ``seq`` and a ``value``
struct, where a null ``value`` is a tombstone (the key was deleted). Records of
one key are ordered by ``(ts, seq)``; ``seq`` is the log offset and rows with
an equal ``seq`` are redelivered copies of one record.
"""

from __future__ import annotations

from pyspark.sql import types as T

CLIENT_DETAILS = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("sex", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("country", T.StringType()),
        T.StructField("city", T.StringType()),
    ]
)

RULE = T.StructType(
    [
        T.StructField("sex_constraint", T.ArrayType(T.StringType(), False)),
        T.StructField("age_constraint", T.ArrayType(T.IntegerType(), False)),
        T.StructField("country_constraint", T.ArrayType(T.StringType(), False)),
        T.StructField("city_constraint", T.ArrayType(T.StringType(), False)),
    ]
)

ANNOUNCEMENT_DETAILS = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("ad_partner_id", T.StringType()),
    ]
)

CLIENT = T.StructType([T.StructField("id", T.StringType()), T.StructField("client_details", CLIENT_DETAILS)])

AD_RULE = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("ad_announcement_id", T.StringType()),
        T.StructField("rule", RULE),
    ]
)

AD = T.StructType([T.StructField("id", T.StringType()), T.StructField("announcement_details", ANNOUNCEMENT_DETAILS)])

PARTNER = T.StructType(
    [T.StructField("id", T.StringType()), T.StructField("name", T.StringType()), T.StructField("url", T.StringType())]
)

VALUES = {"client": CLIENT, "rule": AD_RULE, "ad": AD, "partner": PARTNER}

LOGS = ("client", "rule", "ad", "partner")


def envelope(value: T.StructType) -> T.StructType:
    """The changelog envelope around a record type."""
    return T.StructType(
        [
            T.StructField("key", T.StringType()),
            T.StructField("ts", T.TimestampType()),
            T.StructField("seq", T.LongType()),
            T.StructField("value", value),
        ]
    )


def log_schema(log: str) -> T.StructType:
    """Envelope schema of the ``client``, ``rule``, ``ad`` or ``partner`` log."""
    return envelope(VALUES[log])


# Columns of a match row, in output order.
MATCH_COLUMNS = [
    "match_key",
    "rule_id",
    "client_id",
    "ad_announcement_id",
    "announcement_name",
    "announcement_text",
    "announcement_category",
    "ad_partner_id",
    "ts",
    "seq",
]

# Fields of the match record itself (everything but the key and the ping's time).
MATCH_RECORD_FIELDS = [
    "rule_id",
    "client_id",
    "ad_announcement_id",
    "announcement_name",
    "announcement_text",
    "announcement_category",
    "ad_partner_id",
]

CONSTRAINT_LISTS = ["sex_constraint", "age_constraint", "country_constraint", "city_constraint"]
