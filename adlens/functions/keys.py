"""Output keys, log lines and calendar helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adlens.schemas import MATCH_RECORD_FIELDS

_MICROS_PER_DAY = 86_400_000_000


def match_key(client_id="client_id", rule_id="rule_id", ad_id="ad_announcement_id") -> Column:
    """The JSON key ``{"id":"<client>_<rule>_<ad>"}``, JSON-escaped, no spaces."""
    ids = F.concat_ws("_", F.col(client_id), F.col(rule_id), F.col(ad_id))
    return F.to_json(F.struct(ids.alias("id")))


def match_log_line() -> Column:
    """``id = <key> match = <record JSON>``, with null fields left out of the JSON."""
    record = F.to_json(F.struct(*[F.col(c) for c in MATCH_RECORD_FIELDS]))
    return F.concat(F.lit("id = "), F.col("match_key"), F.lit(" match = "), record)


def utc_day(ts="ts") -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    micros = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    return F.date_from_unix_date(F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int"))


OFFSET_BITS = 48  # leaves room for 32,768 partitions


def record_number(partition="partition", offset="offset") -> Column:
    """One number for a record of a partitioned topic: larger offsets of a partition have larger numbers."""
    return F.shiftleft(F.col(partition).cast("long"), OFFSET_BITS).bitwiseOR(F.col(offset).cast("long"))


def number_parts(seq="seq") -> tuple[Column, Column]:
    """The partition and the offset that a record number was made from."""
    number = F.col(seq)
    return F.shiftright(number, OFFSET_BITS).cast("int"), number.bitwiseAND(F.lit((1 << OFFSET_BITS) - 1))
