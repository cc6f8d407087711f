"""What the corpus jobs return for small tables, against plain versions of the same results."""

import base64
import hashlib
import math
import random
import zlib

import pytest
import xxhash

from curbside.llm import queries
from llm.corpora import ODD_TEXTS, documents, random_texts

NAN, INF = float("nan"), float("inf")


def held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


@pytest.fixture(scope="module")
def texts():
    return random_texts(150, seed=21) + ODD_TEXTS + ["twice the same text", "twice the same text"]


@pytest.fixture(scope="module")
def root(spark, texts, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    documents(spark, texts).write.parquet(f"{folder}/documents.parquet")
    rng = random.Random(2)
    # Made up for the test: vectors with ties, nulls and values that are not finite.
    vectors = [(i, [rng.choice([-0.5, 0.001, 0.3, 1.0]) for _ in range(4)], i % 3) for i in range(150)]
    vectors += [(150, None, 0), (151, [1.0, None, 0.0, 0.0], 0), (200, [NAN, 0.0, 0.0, 0.0], 0), (250, [INF, 0.0, 0.0, 0.0], 0)]
    spark.createDataFrame(vectors, "vec_id bigint, embedding array<float>, label int").write.parquet(f"{folder}/embeddings.parquet")
    pages = [(i, f"http://x/{i}", t) for i, t in enumerate(texts)]
    spark.createDataFrame(pages, "page_id bigint, url string, html string").write.parquet(f"{folder}/pages.parquet")
    labels = [(i, 1, int(i % 3 == 0)) for i in range(0, len(texts), 2)]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_language_and_toxicity_columns(spark, root, texts):
    for job, columns in ((queries.identify_languages, ["doc_id", "held_out", "lang_pred", "score"]),
                         (queries.score_toxicity, ["doc_id", "held_out", "score", "predicted"])):
        got = job(spark, root)
        rows = got.collect()
        assert got.columns == columns and sorted(r["doc_id"] for r in rows) == list(range(len(texts)))
        assert all(r["held_out"] == held_out(r["doc_id"]) and 0 <= r["score"] <= 1 for r in rows)
        if "predicted" in columns:
            assert all(r["predicted"] == (r["score"] >= 0.3) for r in rows)
        else:
            assert {r["lang_pred"] for r in rows} <= {"en", "fr", "und"}


def test_near_duplicate_groups(spark, root, texts):
    def fingerprint(text):
        words = (text or "").encode().lower().translate(bytes.maketrans(b"\t\n\x0b\x0c\r", b"     ")).split(b" ")
        words = [w for w in words if w]
        n = min(3, len(words))
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + n]), 42) for i in range(len(words) - n + 1)] if words else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 2) for p in prints]
        if all(group[i] == group[j] for i, p in enumerate(prints) for j, q in enumerate(prints) if (p ^ q).bit_count() <= 2):
            break
    got = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in queries.group_near_duplicates(spark, root).collect()}
    assert got == {i: (f"{p:016x}", group[i]) for i, p in enumerate(prints)}


def test_nearest_embeddings(spark, root):
    rows = spark.read.parquet(f"{root}/embeddings.parquet").collect()
    vectors = {r["vec_id"]: [math.floor(256 * x) for x in r["embedding"]] for r in rows
               if r["embedding"] and all(x is not None and math.isfinite(x) for x in r["embedding"])}
    want = set()
    for q in (i for i in vectors if i % 50 == 0):
        ranked = sorted((-sum(a * b for a, b in zip(vectors[q], v)), i) for i, v in vectors.items() if i != q)[:5]
        want |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(ranked)}
    got = queries.search_embeddings(spark, root).select("query_id", "rank", "vec_id", "score").collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want


def test_shards(spark, root, texts):
    rows = queries.shard_documents(spark, root).collect()
    assert sorted((r["doc_id"], r["size"], r["text_crc32"]) for r in rows) == [
        (i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in enumerate(texts)]
    slots = [sorted(r["slot"] for r in rows if r["shard"] == s) for s in range(16)]
    assert all(s == list(range(len(s))) for s in slots) and max(map(len, slots)) - min(map(len, slots)) <= 1
    assert {(r["law"], r["grown_shard"]) for r in rows} == {("rows", None)}


def test_shards_receive_whole_documents(spark, root, monkeypatch):
    dealt = []
    shuffle = queries.sharding.shuffle_into_shards
    monkeypatch.setattr(queries.sharding, "shuffle_into_shards", lambda df, *args: dealt.append(df) or shuffle(df, *args))
    queries.shard_documents(spark, root)
    assert dealt[0].columns == spark.read.parquet(f"{root}/documents.parquet").columns


def test_archived_pages(spark, root, texts):
    last = {t or "": i for i, t in enumerate(texts)}
    want = {(i, len((t or "").encode()), base64.b32encode(hashlib.sha1((t or "").encode()).digest()).decode(),
             *(("response", None) if last[t or ""] == i else ("revisit", last[t or ""]))) for i, t in enumerate(texts)}
    got = queries.archive_pages(spark, root).collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want


def test_token_digests(spark, root, texts):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(queries.word_tokenizer_path())
    got = {r["doc_id"]: tuple(r)[1:] for r in queries.encode_and_decode(spark, root).collect()}
    for i, t in enumerate(texts):
        ids = library.encode(t or "", add_special_tokens=False).ids
        packed = b"".join(x.to_bytes(4, "little") for x in ids)
        plain = library.decode(ids, skip_special_tokens=False)
        assert got[i] == (len(ids), hashlib.sha256(packed).hexdigest(), hashlib.sha256(plain.encode()).hexdigest())
