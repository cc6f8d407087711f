"""From raw documents to token ids in five stages.

Each stage takes ``(spark, docs, sf_dir)`` and returns what it keeps with the
columns of ``documents``; the last returns the encoded corpus.  Between stages
the documents are written as Parquet and read again, so a failure repeats one
stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.llm import bpe, line_dedup, mixing, simhash, toxicity
from curbside.llm.common import is_held_out, table
from curbside.llm.queries import word_tokenizer_path
from curbside.session import new_work_dir

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity lexicon does not reject; it learns from ``labels`` outside the held-out quarter."""
    lexicon = toxicity.fit_lexicon(docs, table(spark, sf_dir, "labels").where(~is_held_out(F.col("doc_id"))))
    return toxicity.without_toxic(docs, lexicon).select(*COLUMNS)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without repeated passages; one that has nothing else goes."""
    return (line_dedup.remove_repeated_lines(docs, ["lang", "source"])
            .where("n_removed = 0 or length(trim(text)) > 0")
            .withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*COLUMNS))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row, that with the smallest id, of each group of near duplicates.

    Rows without an id or with a repeated one are grouped like any other; a
    group keeps a row without an id only if it has no other.  Rows get a key
    of their own, stored with them so that it stays the same on each read.
    """
    folder = new_work_dir(spark, "keyed")
    docs.select(F.monotonically_increasing_id().alias("row_key"), *COLUMNS).write.parquet(folder)
    keyed = spark.read.parquet(folder)
    groups = simhash.near_duplicates(keyed.select(F.col("row_key").alias("doc_id"), "text"))
    first = (groups.select(F.col("doc_id").alias("row_key"), "component_id").join(keyed.select("row_key", "doc_id"), "row_key")
             .groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_key")).alias("first")))
    return keyed.join(first.select("first.row_key"), "row_key", "left_semi").select(*COLUMNS)


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A sample with flatter source, language and topic shares."""
    return mixing.sample_documents(docs.select(*COLUMNS))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, ready for training."""
    return bpe.encode_documents(docs, word_tokenizer_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("mixing", mix_to_targets),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; intermediate tables go to the shared checkpoint folder."""
    folder = new_work_dir(spark, "corpus")
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
