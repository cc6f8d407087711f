"""The corpus operators applied to the standard tables.

Every function takes the session and the folder that holds the tables as
``<name>.parquet``, and covers its whole table.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.llm import (alignment, bpe, decontamination, language_id, line_dedup, mixing, sharding, simhash, syncmers, topk_search,
                          toxicity, vector_codes, warc)
from curbside.llm.common import is_held_out, rows_of, saved, table
from curbside.session import new_work_dir

SHARDS = 16
NEIGHBOURS = 5
QUERY_EVERY = 50
VECTOR_SCALE = 256


def word_tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def piece_tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def byte_tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def remove_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Documents without the passages that an earlier document already has."""
    return line_dedup.remove_repeated_lines(table(spark, root, "documents"))


def identify_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    docs = table(spark, root, "documents")
    model = language_id.fit_language_model(docs.where(~is_held_out(F.col("doc_id"))))
    found = language_id.identify_languages(docs, model)
    return found.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def encode_and_decode(spark: SparkSession, root: str) -> DataFrame:
    """Token count and digests of every document's ids and of the text decoded from them."""
    tokenizer = bpe.read_tokenizer(spark, word_tokenizer_path())

    def digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = bpe.WordBpe(tokenizer)
        for doc_ids, texts in rows_of(batches):
            ids = codec.encode(texts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc_ids, pa.int64()), pa.array([len(x) for x in ids], pa.int64()),
                 pa.array([hashlib.sha256(x.astype("<u4")).hexdigest() for x in ids]),
                 pa.array([hashlib.sha256(codec.decode(x)).hexdigest() for x in ids])],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return table(spark, root, "documents").select("doc_id", "text").mapInArrow(
        digests, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string")


def fingerprint_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every document before and after an edit of its last third."""
    return syncmers.edit_robustness(table(spark, root, "documents"))


def group_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(table(spark, root, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def whole_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id, vector`` with components in units of 1/256, rounded down; vectors
    that are null or hold a null, NaN or infinite component are left out."""
    limit = float("inf")
    fine = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(limit)))
    return embeddings.where(F.coalesce(fine, F.lit(False))).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * VECTOR_SCALE)).alias("vector"))


def search_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest neighbours, by inner product, of every fiftieth embedding."""
    vectors = whole_vectors(table(spark, root, "embeddings"))
    return topk_search.top_inner_products(vectors, F.col("vec_id") % QUERY_EVERY == 0, NEIGHBOURS)


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """Move every whole document into one of sixteen shuffled shards whose row
    counts differ by one at most, and report what each shard then holds."""
    sharded = sharding.shuffle_into_shards(table(spark, root, "documents"), F.col("doc_id"), SHARDS)
    text = F.coalesce("row.text", F.lit(""))
    return sharded.select(
        "row.doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def score_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labelled ones."""
    docs = table(spark, root, "documents")
    known = table(spark, root, "labels").where(~is_held_out(F.col("doc_id"))).select("doc_id", "toxic")
    lexicon = toxicity.fit_lexicon(docs, known)
    return toxicity.score_toxicity(docs, lexicon).select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to web archives and report every record as read back."""
    folder = new_work_dir(spark, "archives")
    index = warc.write_archives(table(spark, root, "pages"), folder)
    return warc.read_records(index, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def mix_sources(spark: SparkSession, root: str) -> DataFrame:
    """Sampling probability of every document for a mix with flatter source, language and topic shares."""
    return mixing.mix_documents(table(spark, root, "documents"))


def find_benchmark_text(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document is benchmark text, in passages of ten words, and from how many items."""
    found = decontamination.find_benchmark_passages(table(spark, root, "documents"), table(spark, root, "benchmark"))
    names = F.array_join(F.array_sort(F.col("item_ids").cast("array<string>")), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("bigint").alias("n_items"),
                        F.sha2(names, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def compress_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Eight-digit code of every embedding, what the code loses, and how much that is over each label."""
    vectors = table(spark, root, "embeddings").select("vec_id", F.col("embedding").alias("vector"), "label")
    codebooks = vector_codes.fit_codebooks(vectors)
    coded = saved(vector_codes.encode_vectors(vectors, codebooks))
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def align_tokenizers(spark: SparkSession, root: str) -> DataFrame:
    """How two published tokenizers cut every document, and how common its token pairs are in all of them."""
    index = alignment.index_links(table(spark, root, "documents"), byte_tokenizer_path(), piece_tokenizer_path(),
                                  lambda groups: hashlib.sha256(groups.encode()).hexdigest())
    return alignment.score_documents(index).select(
        "doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum",
        F.col("groups").alias("groups_sha256"))
