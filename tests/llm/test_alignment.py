"""Token links between two tokenizers, compared with counting them one by one."""

import hashlib
import re
from collections import Counter

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, decoders

from curbside.llm import alignment, queries
from llm.corpora import ODD_TEXTS, documents, random_texts

# Made up for the tests: special tokens written out, the mark that pieces use for a space, control characters.
MORE_TEXTS = ["<|endoftext|> as text", "a▁b", "<s>x</s>", "naïve 日本語 👍🏽", "\x00\x01", "  two  blanks ", "<0x41>", "a" * 5000]


def plain_links(texts):
    """Per text the ids of both tokenizers and the index pairs of tokens that end together."""
    a_tokens = Tokenizer.from_file(queries.byte_tokenizer_path())
    a_tokens.encode_special_tokens = True
    b_tokens = SentencePieceProcessor(model_file=queries.piece_tokenizer_path())
    value = {c: i for i, c in enumerate(alignment.byte_characters())}

    def b_bytes(i):
        piece = b_tokens.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if re.fullmatch("<0x..>", piece) else piece.replace("▁", " ").encode()

    for text in texts:
        a = a_tokens.encode(f" {text or ''}", add_special_tokens=False).ids
        b = b_tokens.encode(text or "")
        a_parts, b_parts = [bytes(value[c] for c in a_tokens.id_to_token(i)) for i in a], list(map(b_bytes, b))
        if not text or {b"".join(a_parts), b"".join(b_parts)} != {f" {text}".encode()}:
            yield [], [], []
            continue
        ends = {len(b"".join(b_parts[:k + 1])): k for k in range(len(b))}
        offsets = np.cumsum(list(map(len, a_parts))).tolist()
        yield a, b, [(k, ends[end]) for k, end in enumerate(offsets) if end in ends]


def plain_report(texts):
    found = list(plain_links(texts))
    counts = Counter((a[x], b[y]) for a, b, links in found for x, y in links)
    highest = {}
    for (_, b), n in counts.items():
        highest[b] = max(n, highest.get(b, 0))
    for i, (a, b, links) in enumerate(found):
        starts = [(0, 0)] + [(x + 1, y + 1) for x, y in links]
        groups = ";".join(f"{','.join(map(str, a[s:x + 1]))}|{','.join(map(str, b[t:y + 1]))}" for (s, t), (x, y) in zip(starts, links))
        own = [(counts[a[x], b[y]], highest[b[y]]) for x, y in links]
        yield (i, len(a), len(b), len(links), len(links), sum(n == top for n, top in own), sum(n for n, _ in own),
               hashlib.sha256(groups.encode()).hexdigest() if a else "")


def test_report_over_the_standard_tables(spark, scratch, monkeypatch):
    monkeypatch.setattr(alignment, "BLOCK_LINKS", 2000)  # several blocks for each task
    texts = random_texts(300, seed=5) + ODD_TEXTS + MORE_TEXTS
    documents(spark, texts).write.parquet(f"{scratch}/documents.parquet")
    assert sorted(map(tuple, queries.align_tokenizers(spark, scratch).collect())) == list(plain_report(texts))


def test_pair_counts(spark):
    texts = random_texts(400, seed=6, vocabulary=8) + ["of of of of of"] * 300
    index = alignment.index_links(documents(spark, texts), queries.byte_tokenizer_path(), queries.piece_tokenizer_path())
    links, docs = Counter(), Counter()
    for a, b, found in plain_links(texts):
        pairs = [(a[x], b[y]) for x, y in found]
        links.update(pairs)
        docs.update(set(pairs))
    got = {(r["a_id"], r["b_id"]): (r["n_docs"], r["n_links"]) for r in alignment.count_pairs(index).collect()}
    assert got == {pair: (docs[pair], links[pair]) for pair in links}
    assert max(docs.values()) > 300  # more than a list of slots holds


def test_bitmaps_give_back_their_slots():
    rng = np.random.default_rng(0)
    entries = np.unique(np.r_[rng.integers(0, 4096, 3000), 5 * 4096 + rng.integers(0, 4096, 100), 7 * 4096 + np.arange(4096)])
    ids, counts, bitmaps = alignment.pack_bitmaps(entries // 4096, entries % 4096)
    row, slot = alignment.unpack_bitmaps(bitmaps)
    assert sorted((ids[row] * 4096 + slot).tolist()) == entries.tolist()
    assert counts.sum() == len(entries)


def test_missing_ids_and_no_documents(spark):
    docs = spark.createDataFrame([(None, "of the"), (None, "of the"), (1, None)], "doc_id bigint, text string")
    paths = queries.byte_tokenizer_path(), queries.piece_tokenizer_path()
    rows = alignment.score_documents(alignment.index_links(docs, *paths)).collect()
    assert sorted((r["n_groups"], r["n_best"], r["count_sum"]) for r in rows) == [(0, 0, 0), (2, 2, 4), (2, 2, 4)]
    assert alignment.score_documents(alignment.index_links(docs.limit(0), *paths)).count() == 0
