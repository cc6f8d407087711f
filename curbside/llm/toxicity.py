"""Toxicity scores from a weighted lexicon.

Texts are folded first: look-alike letters of other scripts and digits that
stand in for letters become plain lower-case letters, and everything else
becomes a blank.  Lexicon entries are beginnings of words.  One Aho-Corasick
pass finds them all; exception phrases, harmless words that begin like an
entry, take the entry's weight back.  The sum is set against the text's length.
"""

from __future__ import annotations

import math
import unicodedata
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from heapq import nsmallest
from sys import intern
from zlib import crc32

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.llm.common import rows_of, saved

SAMPLE_DOCS = 8_000
STEM_LETTERS = range(3, 13)
MIN_PRECISION = 0.9
THRESHOLD = 0.3
SCORED_SCHEMA = "doc_id bigint, score double, predicted int"

# Letters of other scripts, digits and signs, each with the Latin letter it is used for.
# A 1 or a bar stands for i as well as for l, so these two letters fold to one.
LOOK_ALIKES = dict(zip("абеёзікмнортухсԁјѕѡ" "αβεηικνορτυχω" "0134578@$€" "l|",
                       "abeeeikmhoptyxcdjsw" "abenikvoptuxw" "oieastbase" "ii"))


class Folding(dict):
    """Character table for ``str.translate`` that fills itself as characters appear."""

    def __missing__(self, code: int) -> str:
        plain = unicodedata.normalize("NFKC", chr(code)).lower()
        folded = "".join(LOOK_ALIKES.get(c, c if c.isalpha() else " ") for c in plain)
        self[code] = folded
        return folded


FOLD = Folding()


def fold(text: str) -> str:
    return f" {text.translate(FOLD)} "


@dataclass
class Lexicon:
    """Word beginnings with weights, harmless words that begin alike, and the
    weight per character from which a text counts as toxic."""
    stems: dict[str, float]
    exceptions: dict[str, float]
    cut: float = 0.0

    def matcher(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for stem, weight in self.stems.items():
            found.add_word(f" {stem.translate(FOLD)}", weight)
        for word, weight in self.exceptions.items():
            found.add_word(f" {word.translate(FOLD)} ", -weight)
        found.make_automaton()
        return found

    def density(self, matcher: ahocorasick.Automaton, text: str) -> float:
        if not len(matcher):
            return 0.0
        folded = fold(text)
        return max(0.0, math.fsum(w for _, w in matcher.iter(folded))) / len(folded)

    def score(self, density: float) -> float:
        """0 to 1, reaching ``THRESHOLD`` where the density reaches the cut."""
        return density / (density + self.cut * (1 / THRESHOLD - 1)) if density > 0 else 0.0


def learn_lexicon(texts: Iterable[tuple[str, int]]) -> Lexicon:
    """Word beginnings that mark toxic texts, from the folded words of texts and whether each is toxic.

    Words known from two or more clean texts are harmless.  Of the others,
    every beginning is weighed by how much more often it occurs in toxic texts;
    it must do so clearly beyond chance for the number of beginnings tried.
    The shortest sufficient beginning stands for all longer ones.
    """
    # Copies would make chance look like evidence: one text counts of those that share their lowest word hashes.
    words = {(tuple(nsmallest(3, (crc32(w.encode()) for w in ws))), y): ws
             for ws, y in ((set(map(intern, t.split())), y) for t, y in texts)}
    bad = [ws for (_, y), ws in words.items() if y]
    clean = [ws for (_, y), ws in words.items() if not y]
    if not bad or not clean:
        return Lexicon({}, {})
    known = Counter(w for ws in clean for w in ws)
    harmless = {w for w, n in known.items() if n > 1}

    def beginnings(ws: set[str]) -> set[str]:
        return {w[:n] for w in ws - harmless for n in STEM_LETTERS if n <= len(w)}

    in_bad = {s: n for s, n in Counter(s for ws in bad for s in beginnings(ws)).items() if n > 2}
    in_clean = Counter(s for ws in clean for s in beginnings(ws) & in_bad.keys())
    share = len(bad) / len(words)
    stems: dict[str, float] = {}
    for stem in sorted(in_bad, key=lambda s: (len(s), s)):
        a, b = in_bad[stem], in_clean[stem]
        p = a / (a + b)
        chance = -a * math.log(p / share) - (b * math.log((1 - p) / (1 - share)) if b else 0)
        if p < MIN_PRECISION or chance + math.log(len(in_bad)) > 0 or any(stem[:n] in stems for n in range(3, len(stem))):
            continue
        stems[stem] = math.log((a + 0.5) / (len(bad) + 1)) - math.log((b + 0.5) / (len(clean) + 1))
    exceptions = {w: stems[w[:n]] for w in harmless for n in STEM_LETTERS if w[:n] in stems}
    return Lexicon(stems, exceptions)


def _distinct_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for ids, texts, toxic in rows_of(batches):
        words = [" ".join(sorted(set(fold(t).split()))) for t in texts]
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(words, pa.string()), pa.array(toxic, pa.int32())],
                                         ["doc_id", "words", "is_toxic"])


def fit_lexicon(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS) -> Lexicon:
    """Learn from the texts of ``docs`` (``doc_id, text``) that ``labels``
    (``doc_id, toxic``) marks 0 or 1: a sample of ``sample_docs`` of the labels,
    chosen by a hash of the id.  Rows without text or label do not count.  Only
    the distinct words of a text reach the driver, however long it is."""
    chosen = (labels.where("toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("is_toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_docs))
    sample = saved(docs.where("text is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))
    words = sample.mapInArrow(_distinct_words, "doc_id bigint, words string, is_toxic int").orderBy("doc_id", "words")
    lexicon = learn_lexicon((r["words"], r["is_toxic"]) for r in words.toLocalIterator())

    def densities(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = lexicon.matcher()
        for texts, in rows_of(batches):
            yield pa.RecordBatch.from_arrays([pa.array([lexicon.density(matcher, t) for t in texts], pa.float64())], ["density"])

    if lexicon.stems:
        toxic = sample.where("is_toxic = 1").select("text").mapInArrow(densities, "density double")
        found = sorted(r["density"] for r in toxic.where("density > 0").collect())
        lexicon.cut = found[len(found) // 20] / 2 if found else 0.0
    return lexicon


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``doc_id, score, predicted`` of every whole text; ``predicted`` is 1 from a score of 0.3.

    Only ``doc_id`` and ``text`` are read.  Null and empty texts score 0.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = lexicon.matcher()
        for ids, texts in rows_of(batches):
            scores = [lexicon.score(lexicon.density(matcher, t or "")) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(scores, pa.float64()),
                 pa.array([int(s >= THRESHOLD) for s in scores], pa.int32())], ["doc_id", "score", "predicted"])

    return docs.select("doc_id", "text").mapInArrow(run, SCORED_SCHEMA)


def without_toxic(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``docs``, all columns, without the rows whose text scores 0.3 or more."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = lexicon.matcher()
        for batch in batches:
            texts = batch.column("text")
            yield batch.filter(pa.array(
                [lexicon.score(lexicon.density(matcher, t.as_py() or "")) < THRESHOLD for t in texts], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
