"""Operators that compare or arrange all rows: near duplicates, search, shards, archives, mixing."""

import base64
import hashlib
import random
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from curbside.llm import mixing, sharding, simhash, topk_search, warc
from llm.corpora import ODD_TEXTS, documents, random_texts


def components(prints: dict[int, int], bits: int) -> dict[int, int]:
    """Smallest reachable id by comparing all pairs."""
    out = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= bits and out[b] < out[a]:
                    out[a], changed = out[b], True
    return out


def test_near_duplicates_equal_brute_force(spark):
    texts = random_texts(120, vocabulary=12) + ODD_TEXTS
    got = {r["doc_id"]: r for r in simhash.near_duplicates(documents(spark, texts)).collect()}
    prints = {}
    for i, t in enumerate(texts):
        words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else c for c in t or "")
                 .translate({c: " " for c in (9, 10, 11, 12, 13)}).split(" ") if w]
        shingles = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert got[i]["fingerprint"] % 2 ** 64 == prints[i]
    expected = components(prints, 2)
    assert {i: r["component_id"] for i, r in got.items()} == expected
    assert simhash.near_duplicates(documents(spark, ["a"]).limit(0)).count() == 0


def test_links_over_chains_and_edge_bits(spark):
    rng = random.Random(2)
    values = [0, -1 % 2 ** 64, 1 << 63, 3 << 62]
    for _ in range(12):  # chains of values two bits apart
        v = rng.getrandbits(64)
        for _ in range(rng.randint(1, 15)):
            values.append(v)
            v ^= (1 << rng.randrange(64)) | (1 << rng.randrange(64))
    prints = dict(enumerate(dict.fromkeys(values)))
    nodes = spark.createDataFrame([(i, v - 2 ** 64 if v >> 63 else v) for i, v in prints.items()], "node bigint, fingerprint bigint")
    found = {r["node"]: r["component"] for r in simhash.smallest_reachable(simhash.links(nodes)).collect()}
    assert {i: found.get(i, i) for i in prints} == components(prints, 2)


@pytest.mark.parametrize("size,spread", [(700, 40), (300, 2), (3, 40), (40, 2 ** 28)])
def test_search_equals_brute_force(spark, monkeypatch, size, spread):
    for name, value in (("BLOCK_ROWS", 150), ("BLOCK_QUERIES", 20), ("SCAN_ROWS", 32), ("PILOT_ROWS", 16)):
        monkeypatch.setattr(topk_search, name, value)
    rng = random.Random(size)
    vectors = {i: [rng.randint(-spread, spread) for _ in range(6)] for i in range(size)}
    rows = [(i, v) for i, v in vectors.items()] + [(size, None), (None, [1] * 6), (size + 1, [])]
    df = spark.createDataFrame(rows, "vec_id bigint, vector array<bigint>")
    got = topk_search.top_inner_products(df, F.col("vec_id") % 7 == 0, 4).collect()
    expected = set()
    for q in range(0, size, 7):
        scores = sorted((-sum(a * b for a, b in zip(vectors[q], v)), i) for i, v in vectors.items() if i != q)
        expected |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:4])}
    assert {tuple(r) for r in got} == expected and len(got) == len(expected)


def test_shards_are_exact_complete_and_repeatable(spark):
    docs = documents(spark, random_texts(203) + ODD_TEXTS)
    docs = docs.unionByName(docs.where("doc_id < 3"))  # repeated rows
    n = docs.count()
    dealt = sharding.shuffle_into_shards(docs, F.col("doc_id"), 16)
    rows = dealt.select("shard", "slot", "row.doc_id").collect()
    sizes = Counter(r["shard"] for r in rows)
    assert sum(sizes.values()) == n and max(sizes.values()) - min(sizes.values()) <= 1 and len(sizes) == 16
    assert {(r["shard"], r["slot"]) for r in rows} == {(s, k) for s, size in sizes.items() for k in range(size)}
    assert Counter(r["doc_id"] for r in rows) == Counter(r["doc_id"] for r in docs.select("doc_id").collect())
    again = sharding.shuffle_into_shards(docs.repartition(5), F.col("doc_id"), 16)
    assert sorted(rows) == sorted(again.select("shard", "slot", "row.doc_id").collect())
    assert sharding.shuffle_into_shards(docs.limit(0), F.col("doc_id"), 16).count() == 0


def test_counts_follow_the_hypergeometric_law():
    rng = random.Random(0)
    draws = Counter(sharding.hypergeometric(rng, 5, 7, 4) for _ in range(20_000))
    expected = {0: 35 / 495, 1: 175 / 495, 2: 210 / 495, 3: 70 / 495, 4: 5 / 495}
    assert all(abs(draws[k] / 20_000 - p) < 0.015 for k, p in expected.items())
    large = [sharding.hypergeometric(rng, 10 ** 11, 3 * 10 ** 11, 10 ** 6) for _ in range(20)]
    assert all(abs(x - 250_000) < 6 * 433 for x in large)


def test_archives_round_trip(spark, scratch):
    # Made-up pages: repeated, empty and null payloads, odd URLs, and payloads that look like records.
    pages = [(i, f"http://x/{i}\r\ny", h) for i, h in enumerate(
        ["<p>a</p>", "<p>b</p>", "<p>a</p>", "", None, "WARC/1.1\r\n\r\n\r\n\r\n", "é\x00" * 50_000, "<p>a</p>"])] + [(8, None, "z"), (None, "u", "v")]
    df = spark.createDataFrame(pages, "page_id bigint, url string, html string").withColumn("digest", F.lit("x"))
    index = warc.write_archives(df, f"file://{scratch}/all")
    got = {r["page_id"]: r for r in warc.read_records(index, f"file://{scratch}/all").collect()}
    html = {i: (h or "").encode() for i, _, h in pages if i is not None}
    assert got.keys() == html.keys()
    for i, payload in html.items():
        last = max(j for j, p in html.items() if p == payload)
        assert (got[i]["record_type"], got[i]["refers_to"]) == (("response", None) if last == i else ("revisit", last))
        assert got[i]["payload_bytes"] == len(payload)
        assert got[i]["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert got[last]["payload"] == payload
    some = warc.read_records(index.where("page_id in (1, 6)"), f"file://{scratch}/all")
    assert {r["page_id"] for r in some.collect()} == {1, 6}
    small = warc.write_archives(df, f"file://{scratch}/large", revisit_from_bytes=100)
    assert warc.read_records(small, f"file://{scratch}/large").where("record_type = 'revisit'").count() == 0
    none = warc.write_archives(df.limit(0), f"file://{scratch}/none")
    assert warc.read_records(none, f"file://{scratch}/none").count() == 0


def test_ranges_are_joined_up_to_a_bound():
    mb = 1 << 20
    reads = list(warc.joined_ranges([("a", 0, 10), ("a", 10, 5), ("a", 900_000, 5), ("a", 900_005, 8 * mb), ("b", 0, 1)]))
    assert [(r[0], r[1], r[2]) for r in reads] == [("a", 0, 15), ("a", 900_000, 900_005), ("a", 900_005, 900_005 + 8 * mb), ("b", 0, 1)]


def test_raked_weights_meet_every_target(spark):
    rng = random.Random(4)
    cells = spark.createDataFrame([(s, l, t, rng.randint(1, 900)) for s in ["a", "b", None] for l in ["en", None] for t in "xyz"],
                                  "source string, lang string, topic string, tokens bigint")
    shares = {"source": {"a": 0.5, "b": 0.3, None: 0.2}, "lang": {"en": 0.6, None: 0.4}, "topic": {"x": 0.1, "y": 0.2, "z": 0.7}}
    targets = {m: spark.createDataFrame(list(v.items()), f"{m} string, target double") for m, v in shares.items()}
    raked = mixing.rake(cells, targets).collect()
    for margin, goal in shares.items():
        for value, share in goal.items():
            assert sum(r["weight"] for r in raked if r[margin] == value) == pytest.approx(share, rel=1e-3)


def test_mix_of_documents(spark):
    texts = random_texts(300) + ODD_TEXTS
    rows = mixing.mix_documents(documents(spark, texts)).collect()
    assert len(rows) == len(texts) and max(r["probability"] for r in rows) == pytest.approx(1)
    expected = sum(r["probability"] for r in rows)
    assert abs(sum(r["is_selected"] for r in rows) - expected) < 5 * expected ** 0.5
    assert mixing.mix_documents(documents(spark, ["a"]).limit(0)).count() == 0


def test_sampling_keeps_columns_that_it_also_uses(spark):
    docs = spark.createDataFrame([(i, "some words", "en", "src", "news" if i % 4 else "sport", -1.0, i) for i in range(400)],
                                 "doc_id bigint, text string, lang string, source string, topic string, probability double, row bigint")
    got = mixing.sample_documents(docs, kept_share=0.5)
    assert got.columns == docs.columns
    assert set(map(tuple, got.collect())) < set(map(tuple, docs.collect()))
    rates = {(r["topic"], round(r["probability"], 6)) for r in mixing.mix_documents(docs, kept_share=0.5).collect()}
    assert {t for t, _ in rates} == {"news", "sport"} and dict(rates)["sport"] > dict(rates)["news"]


def test_rare_values_do_not_shrink_the_mix(spark):
    docs = spark.createDataFrame([(i, "some words here", "en", "large" if i % 10 else "small") for i in range(400)],
                                 "doc_id bigint, text string, lang string, source string")
    rare = spark.createDataFrame([(400, "word", "en", "new"), (401, "word", None, None)], docs.schema)
    for rows in (docs, docs.unionByName(rare)):
        got = mixing.mix_documents(rows, kept_share=0.5).collect()
        total = sum(r["n_tokens"] for r in got)
        assert sum(r["probability"] * r["n_tokens"] for r in got) == pytest.approx(0.5 * total, rel=1e-3)
    assert [r["probability"] for r in got if r["doc_id"] >= 400] == pytest.approx([1, 1])
    assert all(r["probability"] == pytest.approx(1) for r in mixing.mix_documents(docs, kept_share=1).collect())
