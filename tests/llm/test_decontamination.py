"""Benchmark passages in documents, compared with a direct search for every window."""

import hashlib
import random
import re

from curbside.llm import queries
from curbside.llm.decontamination import find_benchmark_passages
from llm.corpora import ODD_TEXTS, documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def expected_hits(texts, items, window=10):
    """Per text: word count, spans of all occurrences and ids of the items they come from."""
    windows = {}
    for item_id, text in items:
        found = words(text)
        size = min(window, len(found))
        for start in range(len(found) - size + 1 if size else 0):
            windows.setdefault(tuple(found[start:start + size]), set()).add(item_id)
    rows = []
    for text in texts:
        found = words(text)
        spans, ids = [], set()
        for start in range(len(found)):
            for size in {len(w) for w in windows}:
                if start + size <= len(found) and tuple(found[start:start + size]) in windows:
                    spans.append((start, start + size))
                    ids |= windows[tuple(found[start:start + size])]
        rows.append((len(found), sorted(spans), sorted(i for i in ids if i is not None)))
    return rows


def sample(seed):
    """Made-up items and texts of few words, so that shingles repeat; some texts quote items."""
    rng = random.Random(seed)
    text = lambda n: " ".join(rng.choices(["of", "The", "a", "über", "B2", "c-d", "ça"], k=n))
    items = [(i, text(rng.randint(1, 30))) for i in range(12)] + [(3, text(15)), (None, text(12)), (20, None), (21, "!"), (22, "")]
    items += [(30, items[0][1]), (31, "one"), (32, "one two")]
    quotes = [text(5) + " " + (item or "") + ", " + text(5) for _, item in items]
    return items, quotes + [text(rng.randint(0, 80)) for _ in range(40)] + ["ONE Two", "one", quotes[0], None] + ODD_TEXTS


def test_passages_equal_a_direct_search(spark):
    items, texts = sample(1)
    benchmark = spark.createDataFrame([(*item, "x", 1) for item in items], "item_id bigint, text string, words string, shingle int")
    for window in (10, 4):
        got = {r["doc_id"]: r for r in find_benchmark_passages(documents(spark, texts), benchmark, window).collect()}
        for i, (n_words, spans, ids) in enumerate(expected_hits(texts, items, window)):
            hit = {word for span in spans for word in range(*span)}
            assert (got[i]["n_words"], got[i]["n_hit"]) == (n_words, len(hit))
            assert ([tuple(s) for s in got[i]["spans"]], got[i]["item_ids"]) == (spans, ids)


def test_a_large_benchmark_is_searched_in_slices(spark, monkeypatch):
    items, texts = sample(2)
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    whole = sorted(find_benchmark_passages(documents(spark, texts), benchmark).collect())
    monkeypatch.setattr("curbside.llm.decontamination.SLICE_ROWS", 40)
    assert sorted(find_benchmark_passages(documents(spark, texts), benchmark).collect()) == whole


def test_repeated_and_missing_ids_and_empty_tables(spark):
    quote = "one two three four five six seven eight nine ten eleven"
    docs = spark.createDataFrame([(None, quote), (None, "other"), (1, quote), (1, quote), (1, "other")], "doc_id bigint, text string")
    benchmark = spark.createDataFrame([(5, quote)], "item_id bigint, text string")
    found = find_benchmark_passages(docs, benchmark).select("doc_id", "n_hit", "item_ids").collect()
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, [(None, 11, [5]), (None, 0, []), (1, 11, [5]), (1, 11, [5]), (1, 0, [])]))
    assert find_benchmark_passages(docs.limit(0), benchmark).count() == 0
    assert find_benchmark_passages(docs, benchmark.limit(0)).where("n_hit = 0").count() == 5


def test_report_over_the_standard_tables(spark, scratch):
    items, texts = sample(3)
    documents(spark, texts).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame(items, "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")
    expected = []
    for i, (n_words, spans, ids) in enumerate(expected_hits(texts, items)):
        n_hit = len({word for span in spans for word in range(*span)})
        digest = hashlib.sha256(",".join(sorted(map(str, ids))).encode()).hexdigest()
        expected.append((i, n_words, n_hit, len(ids), digest, n_hit > 0))
    assert sorted(map(tuple, queries.find_benchmark_text(spark, scratch).collect())) == expected
