"""Small made-up corpora for the tests of the corpus operators."""

import random

from pyspark.sql import DataFrame, SparkSession

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, score string, part string, row string"

# Made up for the tests: nulls, blanks, odd characters, repeated words and a very long text.
ODD_TEXTS = [None, "", " ", "\n\n\n\n", "a", "Ω é ß İ Σ", "12 345", "!!!", "x" * 9, "word " * 3000, "\t tab\x0bfeed ", "Of."]


def documents(spark: SparkSession, texts: list) -> DataFrame:
    """One document per text, ids from 0, with extra columns whose names the operators also use."""
    rows = [(i, t, ["en", None, "fr"][i % 3], f"src{i % 4}" if i % 7 else None, None, "x", "y", "z") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


def random_texts(n: int, seed: int = 0, vocabulary: int = 60) -> list[str]:
    """Texts of made-up words over several lines, some of them copies or near copies."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(vocabulary)]
    texts: list[str] = []
    for _ in range(n):
        if texts and rng.random() < 0.2:
            copy = rng.choice(texts).split(" ")
            if rng.random() < 0.5:
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
        else:
            texts.append("\n".join(" ".join(rng.choices(words, k=rng.randint(1, 9))) for _ in range(rng.randint(1, 9))))
    return texts
