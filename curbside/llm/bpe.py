"""Byte-pair encoding and decoding with a published word-level vocabulary.

Texts are cut into words and each distinct word of a batch is encoded once.  The symbols of all these words lie in one flat array.  Every
round finds each word's lowest-ranked adjacent pair by binary search over the
sorted pair keys, merges all its occurrences, and drops the words that are done.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from curbside.llm.common import rows_of

NO_PAIR = np.iinfo(np.int32).max
MAX_CACHED_CHUNKS = 1_000_000  # some 200 MB
ENCODED_SCHEMA = "doc_id bigint, ids array<int>"
DECODED_SCHEMA = "doc_id bigint, text string"


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    return [chr(b if b in shown else next(spare)) for b in range(256)]


class WordBpe:
    """Codec for a tokenizer file whose model merges bytes within words and
    marks word ends by a suffix."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        model = spec["model"]
        vocab, suffix = model["vocab"], model["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: t.encode() for t, i in (vocab | self.special).items()}
        self.inner = np.array([vocab[c] for c in byte_characters()], np.int64)
        self.final = np.array([vocab[c + suffix] for c in byte_characters()], np.int64)
        self.size = max(vocab.values()) + 1
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order.astype(np.int32)
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int64)  # by rank
        self.words = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.marks = regex.compile("(" + "|".join(
            regex.escape(t) for t in sorted(self.special, key=len, reverse=True)) + ")")
        self.cache: dict[str | int, bytes] = {}

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], NO_PAIR)

    def merge(self, words: list[str]) -> list[bytes]:
        """Token ids of each word, as 32-bit integers, all words merged together round by round."""
        if not words:
            return []
        raw = [w.encode() for w in words]
        lengths = np.array([len(r) for r in raw])
        symbols = self.inner[np.frombuffer(b"".join(raw), np.uint8)]
        ends = np.cumsum(lengths) - 1
        symbols[ends] = self.final[np.frombuffer(b"".join(r[-1:] for r in raw), np.uint8)]
        owner = np.repeat(np.arange(len(words)), lengths)
        ranks = np.full(len(symbols), NO_PAIR, np.int32)  # of the pair that starts here
        stale = np.arange(len(symbols) - 1)
        done = [b""] * len(words)
        while len(symbols):
            stale = stale[(stale >= 0) & (stale < len(symbols) - 1)]
            stale = stale[owner[stale] == owner[stale + 1]]
            ranks[stale] = self.rank(symbols[stale], symbols[stale + 1])
            starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            sizes = np.diff(np.r_[starts, len(owner)])
            lowest = np.minimum.reduceat(ranks, starts)
            finished = lowest == NO_PAIR
            if finished.any():
                ids = symbols.astype("<u4").tobytes()
                for w, a, n in zip(owner[starts[finished]].tolist(), starts[finished].tolist(), sizes[finished].tolist()):
                    done[w] = ids[4 * a:4 * (a + n)]
                live = np.repeat(~finished, sizes)
                symbols, owner, ranks = symbols[live], owner[live], ranks[live]
                lowest, sizes = lowest[~finished], sizes[~finished]
                if not len(symbols):
                    break
            found = np.flatnonzero(ranks == np.repeat(lowest, sizes))
            # Overlapping finds ("aaa") merge from the left: every other one of a run.
            fresh = np.r_[True, np.diff(found) != 1]
            run_start = np.maximum.accumulate(np.where(fresh, np.arange(len(found)), 0))
            found = found[(np.arange(len(found)) - run_start) % 2 == 0]
            symbols[found] = self.merged[ranks[found]]
            kept = np.ones(len(symbols), bool)
            kept[found + 1] = False
            place = np.cumsum(kept) - 1
            ranks[found] = NO_PAIR
            before = found[found > 0] - 1
            ranks[before[owner[before] == owner[before + 1]]] = NO_PAIR
            stale = np.r_[place[found], place[found] - 1]
            symbols, owner, ranks = symbols[kept], owner[kept], ranks[kept]
        return done

    def split(self, chunk: str, marked: bool) -> list[str | int]:
        """Words of a chunk and, if it may be ``marked``, the ids of special tokens written out in it."""
        pieces: list[str | int] = []
        for part in self.marks.split(chunk) if marked else [chunk]:
            if part in self.special:
                pieces.append(self.special[part])
                continue
            # Lower-casing is by single character: no special form for a final sigma.
            plain = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            pieces += [plain] if plain.isalpha() else self.words.findall(plain)
        return pieces

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Ids of each text; null and empty texts have none.

        No word or special token spans a blank, so texts are cut at blanks and
        each distinct chunk is normalised and merged once.
        """
        cut = [(text or "").replace("\n", " ").split(" ") for text in texts]
        if len(self.cache) > MAX_CACHED_CHUNKS:
            self.cache.clear()
        cache = self.cache
        cache.update((i, i.to_bytes(4, "little")) for i in self.special.values())
        marked = any(t in text for text in texts if text for t in self.special)
        new = {chunk: self.split(chunk, marked) for chunk in set().union(*cut).difference(cache)}
        words = list(set().union(*new.values()).difference(cache))
        cache.update(zip(words, self.merge(words)))
        cache.update((chunk, b"".join([cache[w] for w in pieces])) for chunk, pieces in new.items() if chunk not in cache)
        return [np.frombuffer(b"".join(map(cache.__getitem__, chunks)), "<u4") for chunks in cut]

    def decode(self, ids: np.ndarray) -> bytes:
        """UTF-8 text of a list of ids.  Such vocabularies declare no decoder,
        so the tokens are written out with blanks between them."""
        tokens = self.tokens
        return b" ".join([tokens[i] for i in ids.tolist()])


def read_tokenizer(spark: SparkSession, path: str) -> str:
    """The text of a tokenizer file: from the driver's own disk or any store Spark reads."""
    if "://" in path:
        return spark.read.text(path, wholetext=True).first()[0]
    with open(path, encoding="utf-8") as f:
        return f.read()


def encode_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``doc_id, ids`` of every document's whole text.

    One row per input row, in no order; null and empty texts have an empty
    list.  Other columns are ignored and ids may repeat.
    """
    tokenizer = read_tokenizer(docs.sparkSession, tokenizer_path)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = WordBpe(tokenizer)
        for doc_ids, texts in rows_of(batches):
            ids = codec.encode(texts)
            offsets = np.r_[0, np.cumsum([len(x) for x in ids])].astype(np.int32)
            flat = np.concatenate(ids).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc_ids, pa.int64()), pa.ListArray.from_arrays(offsets, pa.array(flat))], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(run, ENCODED_SCHEMA)


def decode_documents(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """``doc_id, text`` decoded from ``doc_id, ids``; null ids give an empty text."""
    tokenizer = read_tokenizer(encoded.sparkSession, tokenizer_path)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = WordBpe(tokenizer)
        for doc_ids, ids in rows_of(batches, step=64):
            texts = [codec.decode(np.array(x or [], np.int64)).decode() for x in ids]
            yield pa.RecordBatch.from_arrays([pa.array(doc_ids, pa.int64()), pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, DECODED_SCHEMA)
