"""Vector codes, compared with a plain search through all entries."""

import hashlib
import math

import numpy as np

from curbside.llm import queries
from curbside.llm.vector_codes import decode_vectors, encode_vectors, fit_codebooks, nearest_entries


def test_search_equals_measuring_every_entry():
    rng = np.random.default_rng(0)
    for n_entries, size in ((1, 3), (2, 1), (16, 2), (40, 5)):
        entries = rng.integers(-4, 5, (n_entries, size))  # many ties and equal entries
        points = rng.integers(-6, 7, (500, size))
        distances = ((points[:, None] - entries) ** 2).sum(axis=2)
        index, distance = nearest_entries(points, entries)
        assert (index == distances.argmin(axis=1)).all() and (distance == distances.min(axis=1)).all()


def plain_report(rows):
    """The report of ``compress_embeddings`` worked out row by row with Python's whole numbers."""
    kept = sorted((i, [math.floor(4096 * x) for x in v], label) for i, v, label in rows
                  if v is not None and all(x is not None and math.isfinite(x) for x in v))
    size = len(kept[0][1]) // 8
    parts = [[tuple(v[p * size:(p + 1) * size]) for p in range(8)] for _, v, _ in kept]
    books = [[own[p] for own in parts[:16]] for p in range(8)]
    nearest = lambda x, book: min((sum((a - b) ** 2 for a, b in zip(x, entry)), k) for k, entry in enumerate(book))
    for _ in range(6):
        for p, book in enumerate(books):
            groups = {}
            for own in parts:
                groups.setdefault(nearest(own[p], book)[1], []).append(own[p])
            books[p] = [tuple(sum(c) // len(groups[k]) for c in zip(*groups[k])) if k in groups else e for k, e in enumerate(book)]
    digest = hashlib.sha256(",".join(str(x) for book in books for e in book for x in e).encode()).hexdigest()
    coded = [[nearest(x, book) for x, book in zip(own, books)] for own in parts]
    errors = [sum(d for d, _ in found) for found in coded]
    by_label = {}
    for (_, _, label), error in zip(kept, errors):
        by_label[label] = by_label.get(label, 0) + error
    return [(i, "".join(f"{k:02x}" for _, k in found), error, by_label[label], digest)
            for (i, _, label), found, error in zip(kept, coded, errors)]


def test_report_over_the_standard_tables(spark, scratch):
    rng = np.random.default_rng(1)
    rows = [(i, rng.normal(size=16).astype(np.float32).tolist(), [None, 1, 2][i % 3]) for i in range(120)]
    rows += [(200 + i, rows[i][1], 2) for i in range(30)]
    rows += [(300, None, 1), (301, [math.nan] * 16, 1), (302, [math.inf] + [0.0] * 15, 1), (303, [None] + [0.0] * 15, 1)]
    spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int").repartition(3).write.parquet(f"{scratch}/embeddings.parquet")
    assert sorted(map(tuple, queries.compress_embeddings(spark, scratch).collect())) == plain_report(rows)


def test_codes_give_back_near_vectors(spark):
    rng = np.random.default_rng(2)
    rows = [(i, (rng.integers(4, size=8) + rng.normal(0, 0.01, 8)).tolist(), "x") for i in range(200)]
    vectors = spark.createDataFrame(rows, "vec_id bigint, vector array<double>, code string")
    books = fit_codebooks(vectors, parts=4, entries=40, rounds=4)
    coded = sorted(encode_vectors(vectors, books).select("vec_id", "code").collect())
    assert np.abs(decode_vectors([code for _, code in coded], books) - [v for _, v, _ in rows]).mean() < 0.1


def test_odd_vectors(spark):
    """Other lengths, huge components, repeated and missing ids, fewer vectors than entries, and none at all."""
    rows = [(None, [1.0, 2.0, 3.0]), (None, [1.0, 2.0, 3.0]), (4, [1.0]), (5, []), (6, [1e300, -1e300, 0.0]), (7, None)]
    vectors = spark.createDataFrame(rows, "vec_id bigint, vector array<double>")
    books = fit_codebooks(vectors, parts=2)
    assert books.shape == (2, 5, 2)
    assert [r["error"] for r in encode_vectors(vectors, books).collect()] == [0] * 5
    assert encode_vectors(vectors.limit(0), fit_codebooks(vectors.limit(0))).count() == 0
