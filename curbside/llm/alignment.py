"""Which tokens of two tokenizers stand for the same text, counted over a whole corpus.

Both tokenizers cut the same bytes.  Where a token of each ends at the same
byte, the two are linked, and everything since the last such place is a group.

Links are counted through inverted bitmaps.  Documents are dealt into blocks, and
a block has compressed bitmaps of its documents for every pair of ids: one of the
documents that hold the pair, in which the bitmaps of the block's batches are
OR-merged, and planes with the binary digits of how many further links each
document has.  A pair's document and link counts are popcounts over all blocks.
The same postings then carry the counts back to their documents.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding

from curbside.llm.bpe import byte_characters, read_tokenizer
from curbside.llm.common import rows_of
from curbside.session import new_work_dir

BATCH_TEXTS = 16
BLOCK_DOCS = 4096
BLOCK_LINKS = 4_000_000  # a block ends early at this many links, which bounds its memory
BITMAP_BYTES = BLOCK_DOCS // 8
DOCUMENTS = 0  # the plane of the documents themselves; plane k has digit k of the further links

# How byte-level vocabularies of this kind split a text before merging: contractions, words, numbers, marks, blanks.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PAIR = ["a_id", "b_id"]
INDEX_SCHEMA = pa.schema([
    ("block", pa.int64()), ("slot", pa.int32()), ("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()),
    ("n_groups", pa.int64()), ("groups", pa.string()),
    ("a_id", pa.int32()), ("b_id", pa.int32()), ("plane", pa.int32()), ("n_bits", pa.int64()), ("bitmap", pa.binary())])
INDEX_FIELDS = ("block bigint, slot int, doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, groups string, "
                "a_id int, b_id int, plane int, n_bits bigint, bitmap binary")


def read_model(spark: SparkSession, path: str) -> bytes:
    """A binary model file: from the driver's own disk or any store Spark reads."""
    if "://" in path:
        return bytes(spark.read.format("binaryFile").load(path).first()["content"])
    with open(path, "rb") as f:
        return f.read()


class TokenizerPair:
    """A byte-level tokenizer (A) and a piece tokenizer with byte fallback (B)."""

    def __init__(self, byte_tokenizer: str, piece_model: bytes):
        self.b = SentencePieceProcessor(model_proto=piece_model)
        spec = json.loads(byte_tokenizer)
        value = {c: bytes([i]) for i, c in enumerate(byte_characters())}
        special = {token["content"] for token in spec["added_tokens"]}
        # Ids follow the order of the merges, and special tokens are never made from text.
        ranks = {b"".join(map(value.__getitem__, token)): i for token, i in spec["model"]["vocab"].items() if token not in special}
        self.a = Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.a_bytes = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.a_bytes[i] = token
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))]
        self.a_sizes, self.b_sizes = (np.array(list(map(len, table))) for table in (self.a_bytes, self.b_bytes))
        self.written = [f"{i}{mark}" for i in range(max(len(self.a_bytes), len(self.b_bytes))) for mark in ",|;"]

    def encode(self, texts: list[str | None]) -> list[tuple[list[int], list[int]]]:
        """Ids of both tokenizers for each text, which gets a space in front; none if either changes the text's bytes."""
        spaced = [" " + (text or "") for text in texts]
        a = map(self.a.encode_ordinary, spaced)
        b = self.b.encode([text or "" for text in texts], num_threads=1)
        return [(x, y) if text and b"".join(map(self.a_bytes.__getitem__, x)) == s.encode() == b"".join(map(self.b_bytes.__getitem__, y))
                else ([], []) for text, s, x, y in zip(texts, spaced, a, b)]

    def align(self, texts: list[str | None]) -> Alignment:
        return Alignment(self, self.encode(texts))


class Alignment:
    """Links and groups of a batch of texts, all of them found together."""

    def __init__(self, tokenizers: TokenizerPair, ids: list[tuple[list[int], list[int]]]):
        self.written = tokenizers.written
        self.n_a, self.n_b = (np.array([len(text[side]) for text in ids], np.int64) for side in (0, 1))
        a, b = (np.array([i for text in ids for i in text[side]], np.int64) for side in (0, 1))
        # Both sides of every text have the same bytes, so byte offsets in the whole batch agree too.
        a_ends, b_ends = np.cumsum(tokenizers.a_sizes[a]), np.cumsum(tokenizers.b_sizes[b])
        at = np.searchsorted(b_ends, a_ends)
        self.a_last = np.flatnonzero(b_ends[np.minimum(at, len(b) - 1)] == a_ends) if len(b) else at
        self.b_last = at[self.a_last]
        self.a, self.b = a, b
        self.text = np.repeat(np.arange(len(ids)), self.n_a)[self.a_last]  # of each link
        self.n_groups = np.bincount(self.text, minlength=len(ids))

    def groups(self) -> list[str]:
        """Every text's groups, as ``a1,a2|b1;a3|b2,b3``."""
        a_at, b_at = np.arange(len(self.a)), np.arange(len(self.b))
        code = np.empty(len(self.a) + len(self.b), np.int64)
        # An A token comes after the B tokens of all earlier groups, a B token after the A tokens of its own group too.
        code[a_at + np.r_[0, self.b_last + 1][np.searchsorted(self.a_last, a_at)]] = self.a * 3 + np.isin(a_at, self.a_last)
        code[b_at + (self.a_last + 1)[np.searchsorted(self.b_last, b_at)]] = self.b * 3 + 2 * np.isin(b_at, self.b_last)
        ends = np.cumsum(self.n_a + self.n_b).tolist()
        return ["".join(map(self.written.__getitem__, code[start:end].tolist()))[:-1] for start, end in zip([0, *ends], ends)]


def _rows(**columns) -> pa.RecordBatch:
    """Index rows with the given columns; the others are null."""
    n = len(next(iter(columns.values())))
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(n, f.type) for f in INDEX_SCHEMA], schema=INDEX_SCHEMA)


def pack_bitmaps(pair: np.ndarray, slot: np.ndarray) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Distinct pairs, their document counts and compressed bitmaps, from entries sorted by pair and slot.

    A bitmap is the list of its 16-bit slots, or all its bits where those are shorter.
    """
    starts = np.flatnonzero(np.r_[True, pair[1:] != pair[:-1]]) if len(pair) else np.zeros(0, np.int64)
    counts = np.diff(np.r_[starts, len(pair)])
    sizes = np.minimum(counts, BITMAP_BYTES // 2)  # in units of 16 bits
    offsets = np.r_[0, np.cumsum(sizes)]
    packed = np.empty(offsets[-1], np.uint16)
    listed = np.repeat(counts < BITMAP_BYTES // 2, counts)
    place = np.arange(len(pair)) - np.repeat(starts - offsets[:-1], counts)
    packed[place[listed]] = slot[listed]
    for i in np.flatnonzero(counts >= BITMAP_BYTES // 2):
        bits = np.zeros(BLOCK_DOCS, bool)
        bits[slot[starts[i]:starts[i] + counts[i]]] = True
        packed[offsets[i]:offsets[i + 1]] = np.packbits(bits).view(np.uint16)
    buffers = [None, pa.py_buffer((2 * offsets).astype(np.int32)), pa.py_buffer(packed)]
    return pair[starts], counts, pa.Array.from_buffers(pa.binary(), len(starts), buffers)


def unpack_bitmaps(bitmaps: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row and slot of every set bit."""
    sizes = np.asarray(pc.binary_length(bitmaps)).astype(np.int64)
    full = sizes == BITMAP_BYTES
    lists, bits = (b"".join(bitmaps.filter(pa.array(kept)).to_pylist()) for kept in (~full, full))
    row, slot = np.nonzero(np.unpackbits(np.frombuffer(bits, np.uint8).reshape(-1, BITMAP_BYTES), axis=1))
    return (np.r_[np.repeat(np.flatnonzero(~full), sizes[~full] // 2), np.flatnonzero(full)[row]],
            np.r_[np.frombuffer(lists, np.uint16), slot])


def _postings(block: int, n_b_ids: int, links: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """The bitmaps of one block from its links, given as ``(pair, slot)`` in one number each."""
    merged, times = np.unique(np.concatenate(links), return_counts=True)
    pair, slot, further = merged // BLOCK_DOCS, merged % BLOCK_DOCS, times - 1
    for plane in range(int(further.max(initial=0)).bit_length() + 1):
        has = np.full(len(pair), True) if plane == DOCUMENTS else (further >> (plane - 1)) & 1 == 1
        ids, counts, bitmaps = pack_bitmaps(pair[has], slot[has])
        yield _rows(block=np.full(len(ids), block), a_id=ids // n_b_ids, b_id=ids % n_b_ids,
                    plane=np.full(len(ids), plane), n_bits=counts, bitmap=bitmaps)


def index_links(docs: DataFrame, byte_tokenizer_path: str, piece_model_path: str,
                describe: Callable[[str], str] = str) -> DataFrame:
    """Encode all texts once and store their links: the index that the other functions read.

    Takes ``doc_id, text``; other columns are ignored, and ids may repeat or be
    null.  Rows with a ``slot`` hold a document and its groups; ``describe`` turns
    the groups' text into what is stored of it, such as a digest.  The other rows
    hold bitmaps.  A text that is null or empty, or whose bytes either tokenizer
    changes, has no tokens.  The index lies in the shared checkpoint folder.
    """
    spark = docs.sparkSession
    byte_tokenizer, piece_model = read_tokenizer(spark, byte_tokenizer_path), read_model(spark, piece_model_path)

    def index(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = TokenizerPair(byte_tokenizer, piece_model)
        n_b_ids = len(tokenizers.b_bytes)
        block, used, links, n_links = TaskContext.get().partitionId() << 32, 0, [], 0
        for doc_ids, texts in rows_of(batches, BATCH_TEXTS):
            if used + len(texts) > BLOCK_DOCS or n_links > BLOCK_LINKS:
                yield from _postings(block, n_b_ids, links)
                block, used, links, n_links = block + 1, 0, [], 0
            found = tokenizers.align(texts)
            yield _rows(block=[block] * len(texts), slot=np.arange(used, used + len(texts)), doc_id=doc_ids, n_a=found.n_a,
                        n_b=found.n_b, n_groups=found.n_groups,
                        groups=[describe(text) if text else "" for text in found.groups()])
            pair = found.a[found.a_last] * n_b_ids + found.b[found.b_last]
            links.append(pair * BLOCK_DOCS + used + found.text)
            used, n_links = used + len(texts), n_links + len(pair)
        if links:
            yield from _postings(block, n_b_ids, links)

    folder = new_work_dir(spark, "token-links")
    docs.select("doc_id", "text").mapInArrow(index, INDEX_FIELDS).write.parquet(folder)
    return spark.read.schema(INDEX_FIELDS).parquet(folder)


def link_weight() -> F.Column:
    """How many links one bit of a bitmap stands for."""
    return F.when(F.col("plane") == DOCUMENTS, F.lit(1)).otherwise(F.expr("shiftleft(1L, plane - 1)")).cast("bigint")


def count_pairs(index: DataFrame) -> DataFrame:
    """``a_id, b_id, n_docs, n_links`` of every pair of ids that is linked anywhere."""
    return index.where("slot IS NULL").groupBy(*PAIR).agg(
        F.sum(F.when(F.col("plane") == DOCUMENTS, F.col("n_bits")).otherwise(0)).alias("n_docs"),
        F.sum(F.col("n_bits") * link_weight()).alias("n_links"))


def score_documents(index: DataFrame) -> DataFrame:
    """Every document with how common its links are in the corpus.

    Returns ``doc_id, n_a, n_b, n_groups, groups``, and over the document's links
    ``count_sum``, the corpus-wide link counts of their pairs, and ``n_best``,
    how many have the highest count of their B id, ties included.
    """
    top = F.max("n_links").over(Window.partitionBy("b_id"))
    pairs = count_pairs(index).select(*PAIR, "n_links", (F.col("n_links") == top).cast("bigint").alias("best"))
    postings = (index.where("slot IS NULL").select("block", *PAIR, "bitmap", link_weight().alias("weight")).join(pairs, PAIR)
                .select("block", "bitmap", (F.col("weight") * F.col("n_links")).alias("worth"),
                        (F.col("weight") * F.col("best")).alias("best")))

    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places: dict[int, int] = {}
        sums = np.zeros((2, 0), np.int64)
        for batch in batches:
            blocks, own = np.unique(np.asarray(batch.column(0)), return_inverse=True)
            base = np.array([places.setdefault(b, len(places)) for b in blocks.tolist()])[own] * BLOCK_DOCS
            sums = np.pad(sums, ((0, 0), (0, len(places) * BLOCK_DOCS - sums.shape[1])))
            row, slot = unpack_bitmaps(batch.column(1))
            for total, column in zip(sums, batch.columns[2:]):
                np.add.at(total, base[row] + slot, np.asarray(column)[row])
        for block, place in places.items():
            part = sums[:, place * BLOCK_DOCS:(place + 1) * BLOCK_DOCS]
            slots = np.flatnonzero(part[0])
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(slots), block)), pa.array(slots.astype(np.int32)),
                                              *map(pa.array, part[:, slots])], ["block", "slot", "count_sum", "n_best"])

    scores = postings.repartition("block").mapInArrow(add_up, "block bigint, slot int, count_sum bigint, n_best bigint")
    return (index.where("slot IS NOT NULL").select("block", "slot", "doc_id", "n_a", "n_b", "n_groups", "groups")
            .join(scores, ["block", "slot"], "left").drop("block", "slot").fillna(0, ["count_sum", "n_best"]))
