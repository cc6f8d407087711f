"""Language identification by cross-parsing.

A suffix automaton of sample text per language accepts exactly the substrings
of that sample.  A text is parsed greedily into the longest phrases that occur
in the sample; the language whose sample explains the text in the fewest
phrases per character wins.  All languages and many pieces of text walk through
one transition table at the same time.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbside.llm.common import rows_of

UNKNOWN = "und"
SAMPLE_DOCS = 60
SAMPLE_CHARS = 40_000
MAX_LETTERS = 125
PIECE_CHARS = 512
PREDICTED_SCHEMA = "doc_id bigint, lang_pred string, score double"


def suffix_automaton(symbols: list[int], width: int) -> np.ndarray:
    """Transition table (states x ``width``) of the automaton of all substrings; -1 where there is none."""
    moves: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for s in symbols:
        new = len(moves)
        moves.append({})
        link.append(0)
        length.append(length[last] + 1)
        p = last
        while p >= 0 and s not in moves[p]:
            moves[p][s] = new
            p = link[p]
        if p >= 0:
            q = moves[p][s]
            if length[p] + 1 == length[q]:
                link[new] = q
            else:
                clone = len(moves)
                moves.append(dict(moves[q]))
                link.append(link[q])
                length.append(length[p] + 1)
                while p >= 0 and moves[p].get(s) == q:
                    moves[p][s] = clone
                    p = link[p]
                link[q] = link[new] = clone
        last = new
    table = np.full((len(moves), width), -1, np.int32)
    for state, row in enumerate(moves):
        for s, to in row.items():
            table[state, s] = to
    return table


@dataclass
class LanguageModel:
    """Automata of all languages in one table.

    Symbol 0 pads (no move), 1 is any run-separating character, 2 any letter
    that no sample has.  ``restart`` gives each language's state after a phrase
    begins anew with a symbol.
    """
    languages: list[str]
    letters: np.ndarray   # code points, sorted; letter i is symbol i + 3
    table: np.ndarray
    roots: np.ndarray
    restart: np.ndarray

    @classmethod
    def fit(cls, samples: dict[str, str]) -> LanguageModel:
        """Languages are ranked by the amount of sample text, which breaks ties."""
        languages = sorted(samples, key=lambda k: (-len(samples[k]), k))
        codes = np.frombuffer("".join(c for t in samples.values() for c in t.lower() if c.isalpha()).encode("utf-32-le"), np.uint32)
        found, times = np.unique(codes, return_counts=True)
        letters = np.sort(found[np.argsort(-times, kind="stable")[:MAX_LETTERS]])
        model = cls(languages, letters, np.empty(0), np.empty(0), np.empty(0))
        width = len(letters) + 3
        tables = [suffix_automaton(model.symbols(samples[k]).tolist(), width) for k in languages]
        model.roots = np.cumsum([0, *map(len, tables)])[:-1].astype(np.int32)
        if not tables:
            return model
        table = np.concatenate([np.where(t >= 0, t + r, -1) for t, r in zip(tables, model.roots)]).astype(np.int32)
        first = table[model.roots]
        model.restart = np.where(first >= 0, first, model.roots[:, None]).astype(np.int32)
        table[:, 0] = np.arange(len(table))
        model.table = table
        return model

    def symbols(self, text: str) -> np.ndarray:
        """Symbols of a text between two separators; separators in a row count once."""
        codes = np.frombuffer((" " + text.lower() + " ").encode("utf-32-le", "replace"), np.uint32)
        at = np.minimum(np.searchsorted(self.letters, codes), len(self.letters) - 1) if len(self.letters) else np.zeros(len(codes), int)
        known = self.letters[at] == codes if len(self.letters) else np.zeros(len(codes), bool)
        out = np.where(known, at + 3, 1).astype(np.uint8)
        other = np.flatnonzero(~known & (codes > 127))
        out[[i for i in other.tolist() if chr(codes[i]).isalpha()]] = 2
        return out[np.r_[True, (out[1:] != 1) | (out[:-1] != 1)]]

    def phrases(self, texts: list[np.ndarray]) -> np.ndarray:
        """Number of phrases of each symbol sequence in each language.

        Sequences are cut into pieces of equal length that are parsed side by
        side; a cut adds at most one phrase, alike for every language.
        """
        sizes = np.array([-(-len(t) // PIECE_CHARS) for t in texts])
        flat = np.zeros(int(sizes.sum()) * PIECE_CHARS, np.uint8)
        for at, t in zip((np.cumsum(sizes) - sizes).tolist(), texts):
            flat[at * PIECE_CHARS:at * PIECE_CHARS + len(t)] = t
        steps = np.ascontiguousarray(flat.reshape(-1, PIECE_CHARS).T)
        width, k = self.table.shape[1], len(self.languages)
        moves, restart = self.table.ravel(), self.restart.ravel()
        state = np.tile(self.roots, (steps.shape[1], 1)).astype(np.int64)
        anew = np.arange(k) * width
        count = np.ones(state.shape, np.int32)
        for symbol in steps:
            state = moves[state * width + symbol[:, None]].astype(np.int64)
            row, lang = np.nonzero(state < 0)
            state[row, lang] = restart[anew[lang] + symbol[row]]
            count[row, lang] += 1
        owner = np.repeat(np.arange(len(texts)), sizes)
        return np.stack([np.bincount(owner, count[:, i], len(texts)) for i in range(k)], axis=1)

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """Language and score of each text.  The score is the winner's share
        when languages are weighted by characters per phrase."""
        names, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
        lettered = [i for i, t in enumerate(texts) if t and any(map(str.isalpha, t))]
        if lettered and self.languages:
            count = self.phrases([self.symbols(texts[i]) for i in lettered])
            share = (1 / count) / (1 / count).sum(axis=1, keepdims=True)
            for i, best, row in zip(lettered, count.argmin(axis=1).tolist(), share):
                names[i], scores[i] = self.languages[best], float(row[best])
        return names, scores


def fit_language_model(labelled: DataFrame, sample_docs: int = SAMPLE_DOCS, sample_chars: int = SAMPLE_CHARS) -> LanguageModel:
    """Learn from ``doc_id, text, lang`` rows; rows without text or language do not count.

    The model learns from ``sample_docs`` documents of each language, chosen by
    a hash of their id, and at most ``sample_chars`` characters of them.
    """
    rows = labelled.where("lang is not null and text is not null")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (rows.select("doc_id", "lang").withColumn("place", F.row_number().over(order))
              .where(F.col("place") <= sample_docs).select("doc_id", "place"))
    taken = rows.join(F.broadcast(chosen), "doc_id").select("lang", "place", "text").collect()
    samples: dict[str, str] = {}
    for row in sorted(taken, key=lambda r: (r["lang"], r["place"])):
        # An equal part of each document, so that a long one does not fill the sample.
        samples[row["lang"]] = samples.get(row["lang"], "") + row["text"][:2 * sample_chars // sample_docs] + "\n"
    return LanguageModel.fit({k: v[:sample_chars] for k, v in samples.items()})


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score`` of every whole text.

    Only ``doc_id`` and ``text`` are read.  A text that is null or has no
    letter is ``und`` with score 0, as is every text when nothing was learned.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in rows_of(batches):
            names, scores = model.predict(texts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, PREDICTED_SCHEMA)
