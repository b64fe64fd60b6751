"""Fill-in-the-middle: texts cut in three and put in an order that trains a model to fill gaps.

Cuts are given in characters, but texts are stored as bytes. Each text gets a learned
index of its character boundaries: straight lines that predict a boundary's byte offset
from its rank to within a fixed error, and the residual of every boundary. A cut is
predicted from its line and corrected by its residual, which gives the exact byte. Text
that is mostly of one alphabet needs few lines, and residuals take one byte each.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adlens.llm.common import text_of

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
CHANGED_PERCENT = 90
SUFFIX_FIRST_PERCENT = 20

MAX_ERROR = 100  # residuals then fit into one byte
FIT_AT_ONCE = 4096


class BoundaryIndex:
    """The byte offsets of a UTF-8 text's character boundaries, its two ends included."""

    def __init__(self, utf8: np.ndarray, max_error: int = MAX_ERROR):
        offsets = np.append(np.flatnonzero((utf8 & 0xC0) != 0x80), len(utf8))
        self.first_ranks, self.first_offsets, self.slopes = [], [], []
        self.residuals = np.empty(len(offsets), np.int8)
        start = 0
        while start < len(offsets):
            end, slope = _longest_line(offsets, start, max_error)
            self.first_ranks.append(start)
            self.first_offsets.append(int(offsets[start]))
            self.slopes.append(slope)
            self.residuals[start:end] = offsets[start:end] - self._predict(len(self.slopes) - 1, np.arange(start, end))
            start = end

    def _predict(self, line: int, rank):
        return self.first_offsets[line] + np.rint(self.slopes[line] * (rank - self.first_ranks[line])).astype(np.int64)

    def offset(self, rank: int) -> int:
        """The byte at which the character number ``rank`` begins."""
        line = int(np.searchsorted(self.first_ranks, rank, "right")) - 1
        return int(self._predict(line, np.int64(rank))) + int(self.residuals[rank])


def _longest_line(offsets: np.ndarray, start: int, max_error: int) -> tuple[int, float]:
    """The end of the longest run from ``start`` that one line through its first point fits, and the line's slope.

    Every further point narrows the range of slopes that pass all points so far
    within ``max_error``; the run ends before the range would be empty.
    """
    low, high, at = -np.inf, np.inf, start + 1
    while at < len(offsets):
        end = min(at + FIT_AT_ONCE, len(offsets))
        run, rise = np.arange(at - start, end - start), offsets[at:end] - offsets[start]
        lows = np.maximum(np.maximum.accumulate((rise - max_error) / run), low)
        highs = np.minimum(np.minimum.accumulate((rise + max_error) / run), high)
        fits = int(np.searchsorted(lows > highs, True))
        if fits:
            low, high = lows[fits - 1], highs[fits - 1]
        at += fits
        if at < end:
            break
    return at, float(low + high) / 2 if at > start + 1 else 0.0


@F.arrow_udf(T.StructType([T.StructField("first", T.IntegerType()), T.StructField("second", T.IntegerType())]))
def cut_bytes(texts: pa.Array, firsts: pa.Array, seconds: pa.Array) -> pa.Array:
    """The bytes at which two characters of each text begin; a null text has none."""
    found = []
    for text, first, second in zip(texts, firsts.to_pylist(), seconds.to_pylist(), strict=True):
        if text.is_valid:
            index = BoundaryIndex(np.frombuffer(text.as_buffer(), np.uint8))
            found.append({"first": index.offset(first), "second": index.offset(second)})
        else:
            found.append(None)
    return pa.array(found, pa.struct([("first", pa.int32()), ("second", pa.int32())]))


def _draw(digest: Column, group: int) -> Column:
    """One of the eight-digit groups of a hexadecimal digest, as a number."""
    return F.conv(F.substring(digest, 8 * group + 1, 8), 16, 10).cast("long")


def fill_in_middle(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    epoch: int = 1,
    changed_percent: int = CHANGED_PERCENT,
    suffix_first_percent: int = SUFFIX_FIRST_PERCENT,
) -> DataFrame:
    """Every text with its middle moved to the end, marked so that a model can learn to fill it in.

    Returns ``doc_id``, ``n`` (characters), ``form``, ``prefix_chars``, ``middle_chars`` and
    ``output``. The form is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle)
    or ``plain`` (unchanged). The draw depends on the id and ``epoch`` alone, so reruns agree
    and each epoch cuts elsewhere.

    - Null texts count as empty; empty texts and those that contain a marker stay plain.
    - Rows without an id all draw the same; repeated rows get the same cuts.
    - Other columns play no part, whatever their names.
    """
    drawn = F.sha2(F.concat(F.lit(f"{epoch}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    rows = docs.select(F.col(key).alias("doc_id"), text_of(text).alias("text"), drawn.alias("drawn"))
    rows = rows.withColumn("n", F.length("text").cast("long"))
    marked = F.contains("text", F.lit(PREFIX)) | F.contains("text", F.lit(SUFFIX)) | F.contains("text", F.lit(MIDDLE))
    plain = (F.col("n") == 0) | marked | (_draw(F.col("drawn"), 2) % 100 >= changed_percent)
    order = F.when(_draw(F.col("drawn"), 3) % 100 < suffix_first_percent, "spm").otherwise("psm")
    one, other = _draw(F.col("drawn"), 0) % (F.col("n") + 1), _draw(F.col("drawn"), 1) % (F.col("n") + 1)
    rows = rows.select(
        "doc_id", "text", "n", F.when(plain, "plain").otherwise(order).alias("form"), F.least(one, other).alias("a"), F.greatest(one, other).alias("b")
    )
    raw = F.when(F.col("form") != "plain", F.col("text").cast("binary"))
    rows = rows.withColumn("cut", cut_bytes(raw, F.col("a"), F.col("b")))

    def part(start: Column, end: Column) -> Column:
        return F.substring(F.col("text").cast("binary"), start + 1, end - start).cast("string")

    first, second = F.col("cut.first"), F.col("cut.second")
    prefix, middle, suffix = part(F.lit(0), first), part(first, second), part(second, F.octet_length("text"))
    psm = F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle)
    spm = F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle)
    changed = F.col("form") != "plain"
    return rows.select(
        "doc_id",
        "n",
        "form",
        F.when(changed, F.col("a")).alias("prefix_chars"),
        F.when(changed, F.col("b") - F.col("a")).alias("middle_chars"),
        F.when(F.col("form") == "psm", psm).when(F.col("form") == "spm", spm).otherwise(F.col("text")).alias("output"),
    )


def restored_text(output: str, form: str) -> Column:
    """The original text, from the output and its form."""
    parts = F.split(F.col(output), f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    prefix = F.when(F.col(form) == "psm", parts[1]).otherwise(parts[2])
    suffix = F.when(F.col(form) == "psm", parts[2]).otherwise(parts[1])
    return F.when(F.col(form) == "plain", F.col(output)).otherwise(F.concat(prefix, parts[3], suffix))
