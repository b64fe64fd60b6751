"""Scoring texts with a Katz back-off model of word trigrams, learned from the corpus itself.

Every n-gram of the training texts is counted, however rare. A word's probability
after two others comes from its trigram's count, discounted by Good and Turing's
estimate. Where the trigram was not seen, the model backs off to the word pair, and
from there to the word alone, with weights that make the probabilities after each
context add up to exactly one.

The n-grams are partitioned by their middle word. A trigram then lies beside the word
pair that it backs off to, so one shuffle brings together all that counting, weighing
and scoring need. There are as many partitions as the corpus needs to keep each one
small. A word too frequent for one partition is spread over several by the word before
it; each of these gets the whole counts of the word pairs found there, and the sums over
all pairs of that word.

Words are known by 64-bit hashes. The counts of frequent words are held by every task,
and those of all others are joined to the partitions that need them.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlens.llm.common import settle, text_of

FREQUENT_WORDS = 1 << 20
PARTITION_TOKENS = 700_000
TOKENS_AT_ONCE = 500_000
CACHED_WORDS = 500_000
DISCOUNTED = 5  # counts up to this one are discounted

END = b""  # no word is empty
LEARN, SCORE = 1, 2
WORD_COUNT, PAIR_COUNT, PAIRS_SEEN, TRIGRAMS_SEEN = range(4)


def words_of(text: str) -> list[bytes]:
    """Words between spaces, tabs and line ends, with A-Z in lower case, and then the end of the text."""
    words = text.encode("utf-8", "replace").lower().split()
    words.append(END)
    return words


def good_turing(seen: dict[int, int], most: int = DISCOUNTED) -> np.ndarray:
    """Katz's discount factors for counts 1 to ``most``, given how many events have each count.

    Counts of counts that don't fall steadily give no valid factor for some
    counts; those are discounted by half an event.
    """
    n = [seen.get(r, 0) for r in range(most + 2)]
    held = (most + 1) * n[most + 1] / n[1] if n[1] else 1.0
    factors = []
    for r in range(1, most + 1):
        d = ((r + 1) * n[r + 1] / (r * n[r]) - held) / (1 - held) if n[r] and held < 1 else 0.0
        factors.append(d if 0 < d < 1 else 1 - 0.5 / r)
    return np.array(factors)


def pair_key(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A 64-bit hash of two numbers in their order."""
    x = a * np.uint64(0x9E3779B97F4A7C15) + b
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        self[word] = h = xxhash.xxh3_64_intdigest(word)
        return h


@dataclass
class Tokens:
    """The tokens of some texts, each with the two before it; ends stand before a text's first word."""

    ids: list
    uses: np.ndarray  # by text: LEARN, SCORE or both
    lengths: np.ndarray
    words: np.ndarray
    before: np.ndarray = field(init=False)
    before_that: np.ndarray = field(init=False)
    text: np.ndarray = field(init=False)

    def __post_init__(self):
        self.before = self.shifted(self.words, self.words[-1])
        self.before_that = self.shifted(self.before, self.words[-1])
        self.text = np.repeat(np.arange(len(self.lengths), dtype=np.uint32), self.lengths)
        self.learned = (self.uses[self.text] & LEARN) > 0

    def shifted(self, values: np.ndarray, end) -> np.ndarray:
        """For each token the value of the one before it, which is ``end`` for a text's first."""
        moved = np.roll(values, 1)
        moved[np.cumsum(self.lengths) - self.lengths] = end
        return moved


def read_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[Tokens]:
    """Tokens of rows ``doc_id, text, uses``, some millions at a time."""
    hashes, ids, uses, words, n = WordHashes(), [], [], [], 0

    def held() -> Tokens:
        return Tokens(ids, np.array(uses, np.uint8), np.array([len(w) for w in words]), np.concatenate(words))

    for batch in batches:
        for doc_id, text, use in zip(*[c.to_pylist() for c in batch.columns], strict=True):
            found = words_of(text)
            words.append(np.fromiter(map(hashes.__getitem__, found), np.uint64, len(found)))
            ids.append(doc_id)
            uses.append(use)
            n += len(found)
            if len(hashes) > CACHED_WORDS:
                hashes.clear()
            if n >= TOKENS_AT_ONCE:
                yield held()
                ids, uses, words, n = [], [], [], 0
    if words:
        yield held()


def _batch(names: str, *columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names=names.split())


def count_words(rows: DataFrame) -> DataFrame:
    """How often each word occurs in the texts to learn from; the end of a text counts as a word."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for t in read_tokens(batches):
            word, n = np.unique(t.words[t.learned], return_counts=True)
            yield _batch("word count", word.view(np.int64), n)

    learned = rows.where(F.col("uses").bitwiseAND(LEARN) > 0)
    return learned.mapInArrow(count, "word long, count long").groupBy("word").agg(F.sum("count").alias("count"))


@dataclass
class Vocabulary:
    """What is known of all words together, and the counts of frequent ones."""

    words: np.ndarray  # sorted hashes of frequent words
    counts: np.ndarray
    tokens: int
    distinct: int
    discounts: np.ndarray
    unseen: float  # P(an unseen word)
    partitions: int
    spread_words: np.ndarray  # sorted hashes of words too frequent for one partition
    spread: np.ndarray  # over how many each goes

    def probability(self, counts: np.ndarray) -> np.ndarray:
        """P(word) by the word's count."""
        return np.where(counts > 0, _discounted(counts, self.discounts) / (self.tokens + 1), self.unseen)

    def is_spread(self, words: np.ndarray) -> np.ndarray:
        return _find(self.spread_words, words)[1]

    def partition(self, before: np.ndarray, middle: np.ndarray) -> np.ndarray:
        at, found = _find(self.spread_words, middle)
        part = np.where(found, before % np.append(self.spread, 1)[at].astype(np.uint64), np.uint64(0))
        return (pair_key(middle, part) % np.uint64(self.partitions)).astype(np.int32)


def _find(table: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each value is in the sorted ``table``, and whether it is there."""
    at = np.searchsorted(table, values)
    return at, np.append(table, np.uint64(0))[at] == values if len(table) else np.zeros(len(values), bool)


def _look_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The value of each wanted key, or 0 without one."""
    order = np.argsort(keys)
    at, found = _find(keys[order], wanted)
    return np.where(found, np.append(values[order], 0)[at], 0)


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A place of each distinct key, and the number of every key among them."""
    number, values = pd.factorize(keys)
    at = np.empty(len(values), np.int64)
    at[number] = np.arange(len(keys))
    return at, number


def _discounted(counts: np.ndarray, discounts: np.ndarray) -> np.ndarray:
    factors = np.concatenate(([1.0], discounts, [1.0]))
    return counts * factors[np.minimum(counts, len(discounts) + 1).astype(np.int64)]


def build_vocabulary(counts: DataFrame, frequent: int = FREQUENT_WORDS, partition_tokens: int = PARTITION_TOKENS) -> Vocabulary:
    """Sum up counted words, and take the most frequent ones, ``frequent`` at most."""
    eighth = F.floor(F.log2("count") * 8).alias("eighth")  # counts in steps of an eighth of a magnitude
    sizes = counts.groupBy(eighth).agg(F.count(F.lit(1)).alias("words"), F.sum("count").alias("tokens"), F.min("count").alias("least"))
    least, tokens, distinct = 1 << 62, 0, 0
    for row in sorted(sizes.collect(), key=lambda r: -r["eighth"]):
        tokens, distinct = tokens + row["tokens"], distinct + row["words"]
        if distinct <= frequent:
            least = row["least"]
    rare = counts.where(F.col("count") <= DISCOUNTED + 1).groupBy("count").agg(F.count(F.lit(1)).alias("words"))
    seen = {r["count"]: r["words"] for r in rare.collect()}
    discounts = good_turing(seen)
    table = counts.where(F.col("count") >= least).toArrow()
    words, n = table["word"].to_numpy().view(np.uint64), table["count"].to_numpy()
    order = np.argsort(words)
    words, n = words[order], n[order]
    freed = sum((1 - d) * r * seen.get(r, 0) for r, d in enumerate(discounts, 1))
    wide = n > partition_tokens // 2
    return Vocabulary(
        words=words,
        counts=n,
        tokens=tokens,
        distinct=distinct,
        discounts=discounts,
        unseen=(1 + freed) / (tokens + 1),
        partitions=tokens // partition_tokens + 1,
        spread_words=words[wide],
        spread=n[wide] * 2 // partition_tokens + 1,
    )


def back_off(
    counts: np.ndarray, lower: np.ndarray, discounts: np.ndarray, context: np.ndarray | None = None, whole: tuple[np.ndarray, np.ndarray] | None = None
) -> np.ndarray:
    """P(word | context) for distinct pairs of a context and a word.

    ``counts`` says how often each was seen and ``lower`` is the word's probability
    in the shorter context. ``context`` numbers the contexts; without it there is
    one. All words seen after a context must be given, unless ``whole`` names the
    context and holds its sums: of counts, of discounted counts and of ``lower``.
    """
    context = np.zeros(len(counts), np.int64) if context is None else context
    sums = np.stack([np.bincount(context, x) for x in (counts, _discounted(counts, discounts), np.where(counts > 0, lower, 0.0))])
    if whole:
        sums[:, whole[0]] = whole[1]
    total, kept, left = sums[0], sums[1] / np.maximum(sums[0], 1), 1 - sums[2]
    some_left = left > 1e-12
    freed = np.where(some_left, np.maximum(1 - kept, 1 / (total + 1)), 0.0)  # at least one event, if nothing was discounted
    seen = _discounted(counts, discounts) * ((1 - freed) / np.where(kept > 0, kept, 1) / np.maximum(total, 1))[context]
    weight = np.where(some_left & (total > 0), freed / np.where(some_left, left, 1), 1.0)
    return np.where(counts > 0, seen, weight[context] * lower)


def count_shared(rows: DataFrame, vocabulary, counts: DataFrame) -> DataFrame:
    """What partitions can't count by themselves: ``kind, context, word, partition, count, word_count, first``.

    These are the rarer words of each partition, and the word pairs there whose first
    word is spread over partitions. ``count`` is a pair's count over all partitions,
    of which one row is marked as the ``first``. Words not seen in training are left out.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v = vocabulary.value
        for t in read_tokens(batches):
            partition = v.partition(t.before_that, t.before)
            for kind, chosen in ((WORD_COUNT, ~_find(v.words, t.words)[1]), (PAIR_COUNT, v.is_spread(t.before))):
                word, there, learned = t.words[chosen], partition[chosen], t.learned[chosen]
                context = t.before[chosen] if kind == PAIR_COUNT else np.zeros(len(word), np.uint64)
                at, number = _distinct(pair_key(pair_key(context, word), there.astype(np.uint64)))
                n = np.bincount(number, learned, len(at)).astype(np.int64)
                yield _batch("kind context word partition count", np.full(len(at), kind, np.int32), context[at].view(np.int64), word[at].view(np.int64), there[at], n)

    parts = rows.mapInArrow(count, "kind int, context long, word long, partition int, count long")
    parts = parts.groupBy("kind", "context", "word", "partition").agg(F.sum("count").alias("count"))
    everywhere = Window.partitionBy("kind", "context", "word")
    whole = parts.repartition("word").select(  # as the join below needs it
        "kind",
        "context",
        "word",
        "partition",
        F.sum("count").over(everywhere).alias("count"),
        (F.col("partition") == F.min("partition").over(everywhere)).alias("first"),
    )
    return whole.join(counts.withColumnRenamed("count", "word_count"), "word")


def sum_spread_pairs(v: Vocabulary, shared: DataFrame) -> np.ndarray:
    """For each spread word its pairs' total count, the sum of their second words' probabilities, and how many have each low count."""
    factors = F.array(*[F.lit(float(d)) for d in (1.0, *v.discounts, 1.0)])
    p = F.col("word_count") * F.get(factors, F.least("word_count", F.lit(DISCOUNTED + 1)).cast("int")) / (v.tokens + 1)
    low = [F.count_if(F.col("count") == r).alias(f"n{r}") for r in range(1, DISCOUNTED + 2)]
    pairs = shared.where((F.col("kind") == PAIR_COUNT) & F.col("first") & (F.col("count") > 0))
    table = pairs.groupBy("context").agg(F.sum("count").alias("total"), F.sum(p).alias("lower"), *low).toPandas()
    sums = np.zeros((len(v.spread_words), DISCOUNTED + 3))
    sums[_find(v.spread_words, table["context"].to_numpy(np.int64).view(np.uint64))[0]] = table.drop(columns="context").to_numpy(float)
    return sums


COMPRESSOR = zstandard.ZstdCompressor(level=1)  # kept, as it costs more to set up than to pack a small partition


def _pack(values: np.ndarray) -> bytes:
    """Compressed numbers, with bytes of the same weight side by side."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T)
    return COMPRESSOR.compress(planes.tobytes())


def _unpack(packed: bytes, n: int, kind) -> np.ndarray:
    width = np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(packed, n * width, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(width, n).T).view(kind).ravel()


def _pack_words(words: np.ndarray, known: np.ndarray) -> tuple[bytes, bytes]:
    """Sorted hashes as the steps between their places in ``known``, where those missing take no step, and the missing ones."""
    at, held = _find(known, words)
    steps = np.zeros(len(words), np.uint32)
    steps[held] = np.diff(at[held] + 1, prepend=0)
    return _pack(steps), _pack(words[~held])


def _unpack_words(steps: bytes, missing: bytes, n: int, known: np.ndarray) -> np.ndarray:
    steps = _unpack(steps, n, np.uint32)
    held, words = steps > 0, np.empty(n, np.uint64)
    words[held] = known[np.cumsum(steps, dtype=np.int64)[held] - 1]
    words[~held] = _unpack(missing, n - int(held.sum()), np.uint64)
    return words


def deal_trigrams(rows: DataFrame, vocabulary) -> DataFrame:
    """All trigrams by partition, packed: ``partition, run, n, n_words, words, rare, trigrams, texts``.

    ``run`` numbers the texts read together. Its ids and lengths lie in a partition
    of their own, below 0.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v, names = vocabulary.value, "partition run n n_words words rare trigrams texts"
        for k, t in enumerate(read_tokens(batches)):
            run = (TaskContext.get().partitionId() << 24) + k
            partition = v.partition(t.before_that, t.before)
            code, kinds = pd.factorize(t.words)
            order = np.argsort(kinds)
            code, kinds = np.argsort(order).astype(np.uint32)[code], kinds[order]
            before = t.shifted(code, code[-1])
            before_that = t.shifted(before, code[-1])
            # Equal contexts side by side take little space once packed.
            order = np.argsort((before.astype(np.uint64) << np.uint64(32)) | before_that)
            order = order[np.argsort(partition[order].astype(np.min_scalar_type(v.partitions)), kind="stable")]
            bounds = np.flatnonzero(np.diff(partition[order], prepend=-1, append=-1))
            texts = (t.text * np.uint32(4) + t.uses[t.text])[order]
            trigrams = np.stack([before_that[order], before[order], code[order]])
            packed = []
            for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                used, number = np.unique(trigrams[:, a:b].ravel(), return_inverse=True)
                words = kinds[used]
                packed.append((int(partition[order[a]]), run, b - a, len(words), *_pack_words(words, v.words), _pack(number.astype(np.uint32)), _pack(texts[a:b])))
            ids = np.array([i or 0 for i in t.ids], np.int64)
            uses = t.uses + np.array([4 * (i is None) for i in t.ids], np.uint8)
            packed.append((-1 - run % 1024, run, len(ids), 0, _pack(ids), b"", _pack(t.lengths.astype(np.int64)), _pack(uses)))
            yield _batch(names, *map(pa.array, zip(*packed, strict=True), TYPES))
    return rows.mapInArrow(deal, "partition int, run long, n int, n_words int, words binary, rare binary, trigrams binary, texts binary")


TYPES = (pa.int32(), pa.int64(), pa.int32(), pa.int32(), *[pa.binary()] * 4)


def unpack_trigrams(v: Vocabulary, dealt: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """A partition's trigrams, as three rows of word hashes, and the text and uses of each."""
    trigrams = np.empty((3, int(dealt["n"].sum())), np.uint64)
    a = 0
    for r in dealt.itertuples():
        trigrams[:, a : a + r.n] = _unpack_words(r.words, r.rare, r.n_words, v.words)[_unpack(r.trigrams, 3 * r.n, np.uint32)].reshape(3, r.n)
        a += r.n
    return trigrams, np.concatenate([_unpack(r.texts, r.n, np.uint32) for r in dealt.itertuples()])


def counts_of_counts(v: Vocabulary, dealt: pd.DataFrame) -> Iterator[tuple[int, int, int]]:
    """How many of a partition's word pairs and trigrams were seen once, twice and so on: ``kind, count, n``.

    Word pairs of spread words are left out, as no partition has all of them.
    """
    trigrams, texts = unpack_trigrams(v, dealt)
    before_that, before, word = trigrams[:, (texts & LEARN) > 0]
    pairs = pair_key(before, word)
    for kind, keys in ((PAIRS_SEEN, pairs[~v.is_spread(before)]), (TRIGRAMS_SEEN, pair_key(before_that, pairs))):
        seen = np.bincount(np.bincount(pd.factorize(keys)[0]), minlength=DISCOUNTED + 2)
        yield from ((kind, r, int(seen[r])) for r in range(1, DISCOUNTED + 2))


def score_partition(v: Vocabulary, spread: np.ndarray, dealt: pd.DataFrame, shared: pd.DataFrame) -> Iterator[tuple]:
    """For each run, its texts in this partition with the sums over their tokens: known words, base score and score."""
    seen = {PAIRS_SEEN: Counter(dict(enumerate(spread[:, 2:].sum(0), 1))), TRIGRAMS_SEEN: Counter()}
    is_seen = shared["kind"] >= PAIRS_SEEN
    for r in shared[is_seen].itertuples():
        seen[r.kind][r.word_count] += r.count
    discounts, shared = [good_turing(n) for n in seen.values()], shared[~is_seen]

    trigrams, texts = unpack_trigrams(v, dealt)
    before_that, before, word = trigrams
    learned = (texts & LEARN) > 0

    other_context, other_word = (shared[c].to_numpy(np.int64).view(np.uint64) for c in ("context", "word"))
    is_pair = (shared["kind"] == PAIR_COUNT).to_numpy(bool)
    pair_count, word_count = (shared[c].to_numpy(np.int64) for c in ("count", "word_count"))

    # Word pairs: those of spread words come with their whole counts, all others are counted here.
    at, pair = _distinct(pair_key(before, word))
    first, second = before[at], word[at]
    times = np.bincount(pair, learned).astype(np.int64)
    is_spread = v.is_spread(first)
    times[is_spread] = _look_up(pair_key(other_context, other_word)[is_pair], pair_count[is_pair], pair_key(first, second)[is_spread])
    place, held = _find(v.words, second)
    count = np.where(held, np.append(v.counts, 0)[place], _look_up(other_word, word_count, second))
    context, firsts = pd.factorize(first)
    number, wide = _find(v.spread_words, firsts)
    total, lower, low = spread[number[wide], 0], spread[number[wide], 1], spread[number[wide], 2:-1]
    whole = np.flatnonzero(wide), np.stack([total, total - low @ ((1 - discounts[0]) * np.arange(1, DISCOUNTED + 1)), lower])
    p_pair = back_off(times, v.probability(count), discounts[0], context, whole)

    contexts = pair_key(before_that, before)
    at, trigram = _distinct(pair_key(contexts, word))
    context, _ = pd.factorize(contexts[at])
    p = back_off(np.bincount(trigram, learned).astype(np.int64), p_pair[pair[at]], discounts[1], context)

    known, base, score = count[pair] > 0, np.log10(count + 1.0)[pair], np.log10(p)[trigram]
    a = 0
    for r in dealt.itertuples():
        own = a + np.flatnonzero(texts[a : a + r.n] & SCORE)
        found, text = np.unique(texts[own] >> np.uint32(2), return_inverse=True)
        if len(found):
            yield r.run, found, *[np.bincount(text, x[own]) for x in (known, base, score)]
        a += r.n


def to_all_partitions(seen: DataFrame, partitions: int, block: int = 4096) -> DataFrame:
    """Add up counts of counts, and give the few sums to each of the partitions."""
    sums = seen.groupBy("kind", "word_count").agg(F.sum("count").alias("count"))
    starts = sums.withColumn("_start", F.explode(F.sequence(F.lit(0), F.lit(partitions - 1), F.lit(block))))
    ends = F.least(F.col("_start") + block, F.lit(partitions)) - 1
    none = F.lit(0).cast("long")  # nulls would turn the other rows' hashes into floats
    return starts.select("kind", none.alias("context"), none.alias("word"), F.explode(F.sequence("_start", ends)).alias("partition"), "count", "word_count")


def score_texts(
    docs: DataFrame,
    training: DataFrame | Column,
    key: str = "doc_id",
    text: str = "text",
    frequent: int = FREQUENT_WORDS,
    partition_tokens: int = PARTITION_TOKENS,
) -> DataFrame:
    """Score every row of ``docs`` by a model learned from ``training``.

    ``training`` is a table, or a condition that chooses rows of ``docs``; the
    latter deals out each text only once.

    Returns ``doc_id``; ``n_tokens``, words and one end; ``n_known``, tokens seen in
    training; ``train_tokens`` and ``train_words``; ``base_score``, the log10
    probability under word counts with one added to each; and ``score``, that of
    the Katz model.

    - Null and empty texts are their end alone.
    - Rows that repeat an id are scored one by one.
    - An empty training table leaves every word unseen; scores stay finite.
    """
    columns = F.col(key).cast("long").alias("doc_id"), text_of(text).alias("text")
    if isinstance(training, Column):
        rows = docs.select(*columns, F.when(training, LEARN | SCORE).otherwise(SCORE).alias("uses"))
    else:
        learn = training.select(F.lit(None).cast("long").alias("doc_id"), columns[1], F.lit(LEARN).alias("uses"))
        rows = docs.select(*columns, F.lit(SCORE).alias("uses")).unionByName(learn)
    spark = docs.sparkSession
    counts = settle(count_words(rows), "word_counts")
    v = build_vocabulary(counts, frequent, partition_tokens)
    vocabulary = spark.sparkContext.broadcast(v)
    shared = settle(count_shared(rows, vocabulary, counts), "shared_counts")
    spread = spark.sparkContext.broadcast(sum_spread_pairs(v, shared))  # at most one row for each frequent word

    def count_seen(dealt: pd.DataFrame) -> pd.DataFrame:
        found = counts_of_counts(vocabulary.value, dealt) if dealt["partition"].iloc[0] >= 0 else ()
        return pd.DataFrame(found, columns=["kind", "word_count", "count"])

    def score(dealt: pd.DataFrame, lookups: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(dealt) and dealt["partition"].iloc[0] < 0:
            out = [(r.run, r.n, True, r.words, r.trigrams, r.texts, None) for r in dealt.itertuples()]
        elif len(dealt):
            for run, texts, known, base, p in score_partition(vocabulary.value, spread.value, dealt, lookups):
                packed = _pack(texts.astype(np.uint32)), _pack(known.astype(np.uint32)), _pack(base), _pack(p)
                out.append((run, len(texts), False, *packed))
        return pd.DataFrame(out, columns=["run", "n", "is_run", "a", "b", "c", "d"])

    def add_up(parts: pd.DataFrame) -> pd.DataFrame:
        run = next(parts[parts["is_run"]].itertuples())
        ids, lengths, uses = _unpack(run.a, run.n, np.int64), _unpack(run.b, run.n, np.int64), _unpack(run.c, run.n, np.uint8)
        sums = np.zeros((3, run.n))
        for r in parts[~parts["is_run"]].itertuples():
            texts = _unpack(r.a, r.n, np.uint32)
            for total, part in zip(sums, (_unpack(r.b, r.n, np.uint32), _unpack(r.c, r.n, float), _unpack(r.d, r.n, float)), strict=True):
                total[texts] += part
        doc_id = pd.Series(ids, dtype="Int64").mask((uses & 4) > 0)
        table = pd.DataFrame({"doc_id": doc_id, "n_tokens": lengths, "n_known": sums[0].astype(np.int64), "base": sums[1], "score": sums[2]})
        return table[(uses & SCORE) > 0]

    # The trigrams are shuffled once: this counts them and then scores them where they lie.
    dealt = deal_trigrams(rows, vocabulary).groupBy("partition")
    seen = dealt.applyInPandas(count_seen, "kind int, word_count long, count long")
    lookups = shared.drop("first").unionByName(to_all_partitions(seen, v.partitions))
    sums = dealt.cogroup(lookups.groupBy("partition")).applyInPandas(score, "run long, n int, is_run boolean, a binary, b binary, c binary, d binary")
    scored = sums.groupBy("run").applyInPandas(add_up, "doc_id long, n_tokens long, n_known long, base double, score double")
    even = float(np.log10(v.tokens + v.distinct + 1))
    return scored.select(
        "doc_id",
        "n_tokens",
        "n_known",
        F.lit(v.tokens).cast("long").alias("train_tokens"),
        F.lit(v.distinct).cast("long").alias("train_words"),
        (F.col("base") - F.col("n_tokens") * even).alias("base_score"),
        "score",
    )
