"""URL rules, mixing, sharding and packing: brute force and exact round trips."""

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from adlens.llm import hilbert, mixing, packing, url_rules
from adlens.llm.queries import SITE_RULES, tokenizer_path
from adlens.llm.tokens import word_tokenizer
from tests.llm.texts import ODD_TEXTS, documents, prose

URLS = [
    None, "", "no scheme", "http://", "http://NET/", "http://net", "https://a.Example.Net/en/1", "https://example.net/EN/1",
    "https://notexample.net/en/", "http://x.example.com/de/?q=/de/", "http://x.org/fr/1#a", "http://x.org?/fr/", "ftp://b/://net/",
    "http://www.cheap-pills.example.com/en/", "http://shop.org/x/ads/1", "http://shop.org/x/ads", "http://a.org/\nads/", "http://e\\E.org/",
]  # fmt: off


def _judge(url, rules):
    found = re.match(r"(?s:.*?)://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]+", lambda m: m[0].lower(), found[1]), found[2]) if found else ("", "")
    fits = []
    for action, rule in rules:
        name, _, start = rule.partition("/")
        if (host == name or host.endswith("." + name)) and path.startswith("/" + start):
            fits.append((len(rule), rule, action))
    return host, path, max(fits, default=(0, None, None))


def test_urls_against_trying_every_rule(spark):
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(URLS)] + [(0, None, "x")], "page_id long, url string, token string")
    rows = {r["page_id"]: r for r in url_rules.judge_urls(pages, url_rules.rules_table(spark, SITE_RULES)).collect()}
    assert len(rows) == len(URLS)
    for i, u in enumerate(URLS):
        host, path, (_, rule, action) = _judge(u, SITE_RULES)
        assert (rows[i]["host"], rows[i]["path"], rows[i]["rule"]) == (host, path, rule), u
        assert action is None or rows[i]["verdict"] == action
    blocked = {URLS[i] for i, r in rows.items() if r["pattern"]}
    assert blocked == {"http://www.cheap-pills.example.com/en/", "http://shop.org/x/ads/1"}
    assert url_rules.judge_urls(pages, url_rules.rules_table(spark, (), ())).where("verdict <> 'allow'").count() == 0


def test_spam_words_are_whole_words_of_a_host(spark):
    spam = ["http://m.casino-win.org/a", "https://free-bets.org", "http://my-ads.track.org:80/", "http://a.org.poker", "http://POKER?x", "http://x-free-money-y.org/"]
    fine = ["http://alphabets.org/", "http://casinoville.org/", "http://a.org/casino-win", "http://roads.org/", "http://money-free.org/", "http://poker_x.org/"]
    pages = spark.createDataFrame(list(enumerate(spam + fine)), "page_id long, url string")
    rows = url_rules.judge_urls(pages, url_rules.rules_table(spark, ())).where("verdict = 'block'").collect()
    assert {r["page_id"] for r in rows} == set(range(len(spam)))
    assert {r["pattern"] for r in rows} == {"^casino^", "^bets^", "^ads^", "^poker^", "^free-money^"}
    allowed = url_rules.rules_table(spark, [("allow", "free-bets.org")])
    assert url_rules.judge_urls(pages.where("page_id = 1"), allowed).first()["verdict"] == "allow"


def test_sources_reach_their_targets(spark):
    texts = [prose(i, 1 + i % 37) for i in range(300)] + ODD_TEXTS
    sources = [[None, "a", "b", "c", "c", "c", "c", "c", "é", "B"][i % 10] for i in range(len(texts))]
    docs = documents(spark, texts, sources).withColumn("size", F.lit(9))
    mix = mixing.mix_sources(docs)
    rows = mix.collect()
    sizes, taken, targets = Counter(), Counter(), {}
    for r in rows:
        s = sources[r["doc_id"]]
        sizes[s], taken[s], targets[s] = sizes[s] + r["size"], taken[s] + r["taken"], r["target"]
        assert r["taken"] <= 2 * r["size"]
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights, full = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}, set()
    while True:  # share out, close full sources, and share out again
        left = 1.5 * sum(sizes.values()) - sum(2 * sizes[s] for s in full)
        open_weight = sum(w for s, w in weights.items() if s not in full)
        want = {s: 2 * sizes[s] if s in full else left * weights[s] / open_weight for s in names}
        if not (more := {s for s in names if want[s] > 2 * sizes[s] and s not in full}):
            break
        full |= more
    assert all(abs(targets[s] - want[s]) < 1e-6 and abs(taken[s] - want[s]) <= 0.5 for s in names)
    assert sorted(rows) == sorted(mixing.mix_sources(docs.repartition(7)).collect())

    mixed = mixing.mixed_documents(docs, mix).collect()
    words = Counter()
    for r in mixed:
        words[r["doc_id"]] += len((r["text"] or "").encode().split())
    assert all(words[r["doc_id"]] == r["taken"] for r in rows)
    assert mixing.mix_sources(docs.where("false")).count() == 0


def test_hilbert_neighbours_are_one_step_apart():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), -1).reshape(-1, 3)
    index = hilbert.hilbert_index(cells, 3)
    assert sorted(index) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(1) == 1).all()


def test_shards_are_even_and_round_trip(spark, scratch):
    docs = documents(spark, [prose(i, i % 50) for i in range(90)] + ODD_TEXTS).withColumn("shard", F.lit("x"))
    placed = hilbert.assign_shards(docs, shards=7)
    slots = defaultdict(list)
    for r in placed.collect():
        slots[r["shard"]].append(r["slot"])
    assert set(slots) == set(range(7)) and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    hilbert.write_shards(docs, placed, f"{scratch}/shards")
    back = spark.read.parquet(f"{scratch}/shards").select("doc_id", "text")
    assert sorted(back.collect(), key=str) == sorted(docs.select("doc_id", "text").collect(), key=str)
    assert hilbert.assign_shards(docs.where("false")).count() == 0


def test_shards_tell_apart_sources_with_a_common_start(spark):
    sources = [f"https://example.org/{'abcd'[i % 4]}" for i in range(80)]
    docs = documents(spark, [f"text {i:02}" for i in range(80)], sources)
    placed = hilbert.assign_shards(docs, shards=4).join(docs, "doc_id").groupBy("shard").agg(F.collect_set("source").alias("held"))
    assert sorted(r["held"] for r in placed.collect()) == [[s] for s in sources[:4]]
    unnamed = docs.withColumn("source", F.when(F.col("doc_id") % 4 != 0, F.col("source")))
    placed = hilbert.assign_shards(unnamed, shards=4).join(unnamed, "doc_id")
    assert placed.where("source is null").select("shard").distinct().count() == 1


def test_ids_are_those_of_a_plain_tokenizer_call():
    from tokenizers import Tokenizer

    plain, ours, r = Tokenizer.from_file(tokenizer_path()), word_tokenizer(tokenizer_path()), random.Random(1)
    special = [t.content for t in plain.get_added_tokens_decoder().values()][:5]
    bits = ["caf\u0065\u0301", "noir", "\u0301", "\u0308a", "é", "ß", "ﬁ", "É", "x", "'s", "?!", "—", "\u200b", "\u00a0", "\U0001f600", "7", " ", " ", "\n", "\t", "  ", *special]
    for _ in range(3000):
        text = "".join(r.choice(bits) for _ in range(r.randint(1, 12)))
        assert np.frombuffer(ours.encode(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids, ascii(text)


def test_packed_pieces_hold_every_token_once(spark):
    from tokenizers import Tokenizer

    texts = [prose(i, 5 + 13 * (i % 31)) for i in range(120)] + ODD_TEXTS + ["Été, straße! ſı don't 42nd"]
    docs = documents(spark, texts).withColumn("ids", F.lit(1))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(docs, tokenizer_path(), window=256, open_windows=4).collect():
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert len(ids) == r["length"]
        pieces[r["doc_id"]].append((r["start"], ids))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    whole = Tokenizer.from_file(tokenizer_path())
    for i, t in enumerate(texts):
        ids = [x for _, part in sorted(pieces[i]) for x in part]
        assert ids == [*whole.encode(t or "", add_special_tokens=False).ids, 1], t
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]
    lengths = [sum(n for _, n in parts) for parts in sequences.values()]
    assert max(lengths) <= 256 and sum(lengths) > 0.97 * 256 * len(lengths)
    assert packing.pack_documents(docs.where("false"), tokenizer_path()).count() == 0


def test_pipeline_keeps_clean_documents(spark, scratch):
    import corpus_pipeline

    assert os.environ["TOKENIZER_DIR"]
    texts = [prose(i, 120) for i in range(30)]
    docs = documents(spark, [*texts, texts[0], texts[1] + " more"])
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(0, 0, 1)], "doc_id long, toxic int, quality int").write.parquet(f"{scratch}/labels.parquet")
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, kept, scratch)
        assert kept.columns == docs.columns, name
    assert {r["doc_id"] for r in kept.collect()} >= set(range(30)) and kept.count() <= 31
    packed = corpus_pipeline.run(spark, scratch)
    assert packed.agg(F.sum("length")).first()[0] > 0


def test_pipeline_with_null_and_repeated_ids(spark, scratch):
    import corpus_pipeline

    texts = [prose(i, 120) for i in range(24)]
    plain = documents(spark, [*texts, *[texts[0]] * 4])  # copies of one row
    doc_id = F.when(F.col("doc_id") >= 24, 0).when(F.col("doc_id") % 4 == 1, None).when(F.col("doc_id") % 4 == 2, 2).otherwise(F.col("doc_id"))
    docs = plain.withColumn("doc_id", doc_id.cast("long")).withColumn("source", F.lit("s"))
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(0, 0, 1)], "doc_id long, toxic int, quality int").write.parquet(f"{scratch}/labels.parquet")
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, kept, scratch)
    assert sorted(r["text"] for r in kept.collect()) == sorted(texts)
    mixed = corpus_pipeline.mix_by_weight(spark, kept, scratch)
    assert mixed.columns == docs.columns
    rows = mixed.collect()
    assert sum(len(r["text"].split()) for r in rows) == 1.5 * 24 * 120
    assert {r["text"] for r in rows} >= set(texts)
    again = corpus_pipeline.mix_by_weight(spark, kept.repartition(5), scratch)
    assert sorted(again.collect(), key=str) == sorted(rows, key=str)
    packed = corpus_pipeline.pack(spark, mixed, scratch)
    assert packed.where("doc_id is null").count() > 0
