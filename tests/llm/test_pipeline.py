"""Stages of the corpus pipeline on rows without an id and rows that repeat one."""

import random

import corpus_pipeline
from curbside.llm import mixing
from llm.corpora import DOCS


def rows_of(spark, pairs):
    return spark.createDataFrame([(i, t, "en", "src", len(t), None, None, None) for i, t in pairs], DOCS)


def test_near_duplicates_leave_one_row_per_group(spark):
    rng = random.Random(6)
    a, b, c, d = (" ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(40)) for _ in range(4))
    docs = rows_of(spark, [(None, a), (None, b), (None, b), (3, c), (3, c), (7, d), (None, d), (5, d)])
    got = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted((r["doc_id"] or 0, r["text"]) for r in got) == sorted([(0, a), (0, b), (3, c), (5, d)])


def test_mixing_judges_each_row(spark):
    docs = rows_of(spark, [(None if i % 2 else i, f"text number {i}") for i in range(400)])
    got = corpus_pipeline.mix_to_targets(spark, docs, "").collect()
    assert 80 < sum(r["doc_id"] is None for r in got) < 160
    selected = {r["doc_id"] for r in mixing.mix_documents(docs).where("is_selected and doc_id is not null").collect()}
    assert {r["doc_id"] for r in got} - {None} == selected
