"""Fill-in-the-middle, benchmark leaks and vector codes against plain Python versions."""

import hashlib
import math
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from adlens.llm import decontamination, infill, vector_codes
from tests.llm.texts import ODD_TEXTS, documents, prose


@pytest.mark.parametrize("max_error", [1, 100])
def test_boundary_index_is_exact(max_error):
    for text in ["", "a", "aé€\U0001f600" * 50, "x" * 9000, "жы" * 5000 + "a" * 5000 + "漢字" * 3000]:
        index = infill.BoundaryIndex(np.frombuffer(text.encode(), np.uint8), max_error)
        assert [index.offset(k) for k in range(0, len(text) + 1, 7)] == [len(text[:k].encode()) for k in range(0, len(text) + 1, 7)]
        assert len(index.slopes) < 10 or max_error == 1


def _infilled(doc_id, text):
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    a, b = sorted((h[0] % (len(text) + 1), h[1] % (len(text) + 1)))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return doc_id, len(text), "plain", None, None, text
    if h[3] % 100 < 20:
        return doc_id, len(text), "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, len(text), "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_infill_cuts_and_restores_every_text(spark):
    texts = [*ODD_TEXTS, "with a <M> marker", "<", "<<P", "P>S>M>", "\x00a\x00b", *["<é漢\U0001f600S>" * i for i in range(1, 60)], prose(1, 3000)]
    docs = documents(spark, texts)
    made = infill.fill_in_middle(docs.withColumn("n", F.lit(1)).withColumn("cut", F.lit("x"))).cache()
    want = {_infilled(i, t or "") for i, t in enumerate(texts)}
    assert {tuple(r) for r in made.collect()} == want
    assert len({w[2] for w in want}) == 3
    restored = {r[0]: r[1] for r in made.select("doc_id", infill.restored_text("output", "form")).collect()}
    assert [restored[i] for i in range(len(texts))] == [t or "" for t in texts]
    twice = infill.fill_in_middle(docs.unionByName(docs))
    assert twice.count() == 2 * len(texts) and twice.distinct().count() == len(texts)
    assert infill.fill_in_middle(docs.where("false")).count() == 0
    nameless = infill.fill_in_middle(docs.withColumn("doc_id", F.lit(None).cast("long")))
    assert nameless.where("output is not null").count() == len(texts)


WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _words(text):
    return WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _leaks(text, items, window):
    words, hit, found = _words(text), set(), set()
    for item_id, item in items:
        of_item = _words(item)
        size = min(window, len(of_item))
        cut = {tuple(of_item[i : i + size]) for i in range(len(of_item) - size + 1)} if size else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i : i + size]) in cut:
                hit.update(range(i, i + size))
                found.add(str(item_id))
    return len(words), len(hit), tuple(sorted(found))


@pytest.mark.parametrize(("window", "vocabulary", "blocks"), [(10, 4000, 500_000), (6, 3, 500_000), (4, 6, 20)])
def test_leaks_against_comparing_all_windows(spark, window, vocabulary, blocks):
    items = [(i, prose(100 + i, 5 + 3 * i, vocabulary)) for i in range(20)]
    items += [(30, None), (31, "..."), (32, "Größe,one"), (33, "ONE TWO three"), (4, items[3][1]), (34, "same same same same same")]
    texts = [*ODD_TEXTS, "größe! ONE two; Three", "GRÖSSE one", "same-" * 40, "É one"]
    for i in range(60):
        lines = [prose(i, 20, vocabulary), items[i % 20][1].replace(" ", " - ").upper(), prose(i + 1000, i, vocabulary)]
        texts.append(" ".join(lines[: 1 + i % 3]))
        texts.append(" ".join(items[i % 20][1].split()[i % 5 : i % 5 + window - i % 2]))
    docs = documents(spark, texts).withColumn("words", F.lit(1)).withColumn("digest", F.lit(2))
    bench = spark.createDataFrame(items, "item_id long, text string").withColumn("size", F.lit("x"))
    found = decontamination.benchmark_overlap(docs.unionByName(docs.limit(3)), bench, window=window, block_windows=blocks).collect()
    assert len(found) == len(texts) + 3
    got = {r["doc_id"]: (r["n_words"], r["n_hit"], tuple(r["items"])) for r in found}
    assert [got[i] for i in range(len(texts))] == [_leaks(t, items, window) for t in texts]
    assert any(g[1] for g in got.values()) and not all(g[1] for g in got.values())


def test_no_benchmark_and_no_documents(spark):
    docs, bench = documents(spark, ["one two", None]), spark.createDataFrame([(None, "one two")], "item_id long, text string")
    assert {tuple(r) for r in decontamination.benchmark_overlap(docs, bench.where("false")).select("n_words", "n_hit").collect()} == {(2, 0), (0, 0)}
    assert decontamination.benchmark_overlap(docs.where("false"), bench).count() == 0
    assert decontamination.benchmark_overlap(docs, bench).where("doc_id = 0").first()["items"] == [""]


def _codes_by_hand(rows, parts, entries, rounds):
    """Codebooks and codes with plain integers: every part is compared with every entry."""
    longest = max((len(v) for _, v, _ in rows), default=0)
    width = -(-longest // parts)
    cut = []
    for _, v, _ in rows:
        whole = [math.floor(256 * x) for x in v] + [0] * (parts * width - len(v))
        cut.append([whole[p * width : (p + 1) * width] for p in range(parts)])
    order = sorted(range(len(rows)), key=lambda i: (rows[i][0], rows[i][1]))[:entries]
    books = [[cut[i][p] for i in order] for p in range(parts)]

    def near(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, e)), k) for k, e in enumerate(book))

    for _ in range(rounds):
        for p in range(parts):
            members = [[] for _ in books[p]]
            for c in cut:
                members[near(c[p], books[p])[1]].append(c[p])
            books[p] = [[sum(x) // len(m) for x in zip(*m)] if m else e for m, e in zip(members, books[p])]
    found = [[near(c[p], books[p]) for p in range(parts)] for c in cut]
    return books, [(bytes(k for _, k in f), sum(d for d, _ in f)) for f in found]


@pytest.mark.parametrize(("size", "parts", "entries"), [(12, 4, 8), (10, 4, 5), (4, 4, 64), (14, 2, 8)])
def test_codes_against_comparing_all_entries(spark, size, parts, entries):
    r = np.random.default_rng(size)
    rows = [(int(i), [float(x) for x in r.normal(size=size).round(2)], int(i) % 3 or None) for i in r.permutation(150)]
    rows += [rows[0], (500, rows[1][1], 1), (501, [0.0] * size, 2), (502, [1.0], 2), (503, [], None)]
    odd = [(600, None, 1), (601, [1.0, None], 1), (602, [math.nan] * size, 1), (603, [math.inf] * size, 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int").repartition(5)
    coded, books = vector_codes.compress_vectors(table.withColumn("vector", F.lit(1)), parts=parts, entries=entries)
    want_books, want = _codes_by_hand(rows, parts, entries, 2)
    assert books.tolist() == want_books
    got = coded.collect()
    by_label = {}
    for (_, _, label), (_, error) in zip(rows, want):
        by_label[label] = by_label.get(label, 0) + error
    expected = sorted((i, code, error, by_label[label]) for (i, _, label), (code, error) in zip(rows, want))
    assert sorted((g["vec_id"], bytes(g["codes"]), g["error"], g["label_error"]) for g in got) == expected
    decoded = vector_codes.decoded_vectors([g["codes"] for g in got], books)
    scaled = {i: vector_codes.scaled_parts([v], books.shape[2], parts).reshape(-1) for i, v, _ in rows}
    assert all(((scaled[g["vec_id"]] - d) ** 2).sum() == g["error"] for g, d in zip(got, decoded))


def test_no_vectors_and_huge_components(spark):
    table = spark.createDataFrame([(1, [1e300, -1e300], None), (2, [0.0, 0.0], None)], "vec_id long, embedding array<double>, label int")
    assert {r["error"] for r in vector_codes.compress_vectors(table)[0].collect()} == {0}
    assert vector_codes.compress_vectors(table.where("false"))[0].count() == 0
