"""Exact, near and passage dedup against brute force."""

import hashlib
import re
from collections import defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F

from adlens.llm import block_naming, passages, simhash
from tests.llm.texts import ODD_TEXTS, documents, prose

SPACES = re.compile(r"[\x20\x09-\x0D]+")


@pytest.mark.parametrize("block_chars", [3, 8192])
def test_equal_texts_share_one_identity(spark, block_chars):
    long = prose(1, 60)
    texts = [*ODD_TEXTS, long, long.replace(" ", "\n", 5), long + " x", long[:-1], "abcabc", "abcab", "abc"]
    got = block_naming.identify_texts(documents(spark, texts).withColumn("name", F.lit("x")), block_chars=block_chars)
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups[SPACES.sub(" ", t or "")].append(i)
    want = {
        (i, ids[0], len(ids), i == ids[0], hashlib.sha256(t.encode()).hexdigest()) for t, ids in groups.items() for i in ids
    }
    assert {tuple(r) for r in got.collect()} == want


def test_repeated_rows_and_empty_tables(spark):
    twice = documents(spark, ["a", "a", "b"])
    rows = block_naming.identify_texts(twice.unionByName(twice)).collect()
    assert sorted((r["doc_id"], r["keep_id"], r["group_size"]) for r in rows) == [(0, 0, 2), (1, 0, 2), (2, 2, 1)]
    nothing = twice.where("false")
    assert block_naming.identify_texts(nothing).count() == 0
    assert simhash.near_duplicates(nothing).count() == 0
    assert passages.repeated_passages(nothing).count() == 0


def _fingerprint(text: str) -> int:
    words = text.encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_are_the_components_of_all_close_pairs(spark, monkeypatch):
    monkeypatch.setattr(simhash, "SHARD_SIZE", 16)  # several shards even for few texts
    texts = list(ODD_TEXTS)
    for i in range(60):
        text = prose(i, 400)
        texts += [text, text.replace(" ", "  ", 1), f"{text} more{i}", f"start{i} {text} end{i}"][: 1 + i % 4]
    got = {r["doc_id"]: r for r in simhash.near_duplicates(documents(spark, texts)).collect()}
    prints = [_fingerprint(t or "") for t in texts]
    assert [got[i]["fingerprint"] % (1 << 64) for i in range(len(texts))] == prints

    root = list(range(len(texts)))
    for _ in texts:  # the smallest id spreads along close pairs
        root = [min(root[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 3) for i in range(len(texts))]
    assert [got[i]["component_id"] for i in range(len(texts))] == root
    assert len(set(root)) < len(texts) - 30


def test_long_passages_are_found_and_removed(spark):
    shared = [prose(1000 + i, 60) for i in range(8)]
    texts = [prose(i, 150) for i in range(40)]
    for i in range(16):
        texts[i] = f"{prose(2000 + i, 30)} {shared[i % 8]} {prose(3000 + i, 40)}"
    line = prose(4000, 12)  # a short line that many texts share is no passage
    texts[20:] = [f"{t} {line}" for t in texts[20:]]
    docs = documents(spark, [*texts, None, "", "short"])
    found = passages.repeated_passages(docs)
    rows = found.collect()
    assert {r["doc_id"] for r in rows} == set(range(8, 16))
    assert all(r["first_doc_id"] == r["doc_id"] - 8 for r in rows)

    cleaned = {r["doc_id"]: r["text"] for r in passages.remove_passages(docs, found).collect()}
    assert all(cleaned[i] == docs_text for i, docs_text in enumerate(texts) if not 8 <= i < 16)
    for r in rows:
        words = texts[r["doc_id"]].split()
        assert cleaned[r["doc_id"]].split() == words[: r["first_word"]] + words[r["first_word"] + r["words"] :]
    assert passages.repeated_passages(docs.withColumn("digest", F.lit(1)).unionByName(docs.withColumn("digest", F.lit(2)))).count() == len(rows)


def test_passages_are_exactly_the_words_in_shared_runs(spark):
    """A small vocabulary, so that short phrases are shared by chance everywhere."""
    texts = [prose(i, 200, 30) for i in range(60)] + ["same " * 70, "same " * 90, prose(1, 51, 30), prose(1, 50, 30)]
    for i in range(60, 100):
        part = texts[i % 60].split()
        texts.append(" ".join([*part[: i % 70], "new", *part[i % 70 : 60 + i], f"x{i}", *prose(i, i, 30).split()]))
    docs = documents(spark, [*texts, None, "a " * 20_000, "b\n" * 20_000])
    least, seen, want = 51, set(), {}
    for i, t in enumerate(texts):
        words = t.split()
        windows = [tuple(words[k : k + least]) for k in range(len(words) - least + 1)]
        want[i] = {w for k, cut in enumerate(windows) if cut in seen for w in range(k, k + least)}
        seen.update(windows)
    got = {i: set() for i in range(len(texts))}
    for r in passages.repeated_passages(docs.withColumn("shift", F.lit("x"))).collect():
        got[r["doc_id"]] |= set(range(r["first_word"], r["first_word"] + r["words"]))
        assert r["first_doc_id"] < r["doc_id"]
    repeating = 61  # one word over and over matches at every shift, of which some are compared
    assert len(got[repeating]) >= least and got.pop(repeating) <= want.pop(repeating)
    assert got == want and sum(map(bool, want.values())) > 35
