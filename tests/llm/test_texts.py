"""Operators that read each text: line removal, language, tokens, fingerprints, toxicity."""

import hashlib
import os
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from curbside.llm import bpe, language_id, line_dedup, syncmers, toxicity
from llm.corpora import ODD_TEXTS, documents, random_texts


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_line_removal_equals_brute_force(spark):
    rng = random.Random(3)
    texts = ["\n".join(rng.choices("abcdef", k=rng.randint(0, 12))) for _ in range(60)] + ODD_TEXTS + ["a\na\na\na\na"]
    long = " ".join("w" * (k % 5 + 1) for k in range(50))
    texts += [f"1\n{long}\n2", f"3\n{long} \n4\n{long}", long[2:] + "\n5", long[2:] + "\n6"]  # the last two have 49 words
    texts += ["other\n\nsummary\n\nbeta", "x\n\nsummary\n\ny", "\nu\n\nv\nw", "z\nu\nv\n\n\nw\nz"]
    first, marks = {}, []
    for i, t in enumerate(texts):
        lines = [(p, x.strip(" ")) for p, x in enumerate((t or "").split("\n")) if x.strip(" ")]
        for n in (3, 2, 1):
            for start in range(len(lines) - n + 1):
                places, window = zip(*lines[start:start + n])
                if n == 3 or sum(len(x.split(" ")) for x in window) >= 50:
                    marks.append((i, places[0], places[-1], first.setdefault(window, (i, places[0], places[-1]))))
    got = by_id(line_dedup.remove_repeated_lines(documents(spark, texts), ["source"]))
    for i, t in enumerate(texts):
        gone = {line for j, p, last, kept in marks if j == i and kept != (i, p, last)
                for line in range(max(p, kept[2] + 1) if kept[0] == i else p, last + 1)}
        expected = t if t is None else "\n".join(x for n, x in enumerate(t.split("\n")) if n not in gone)
        assert (got[i]["text"], got[i]["n_removed"]) == (expected, len(gone))


def test_headings_and_the_kept_passage_stay(spark):
    texts = ["Intro\n\nSummary\n\nAlpha text", "Other\n\nSummary\n\nBeta text", "a\na\na\na\na"]
    got = by_id(line_dedup.remove_repeated_lines(documents(spark, texts)))
    assert [got[i]["text"] for i in range(3)] == [*texts[:2], "a\na\na"]


def test_seen_passage_goes_from_a_text_that_has_copies(spark):
    texts = ["a\nb\nc", "x\na\nb\nc\ny", "x\na\nb\nc\ny"]
    got = by_id(line_dedup.remove_repeated_lines(documents(spark, texts)))
    assert [got[i]["text"] for i in range(3)] == ["a\nb\nc", "x\ny", ""]


def test_two_lines_are_a_passage_if_long_together(spark):
    pair = " ".join(["left"] * 30) + "\n" + " ".join(["right"] * 20)
    short = " ".join(["up"] * 30) + "\n" + " ".join(["down"] * 19)
    got = by_id(line_dedup.remove_repeated_lines(documents(spark, [f"1\n{pair}\n2\n{short}\n3", f"4\n{pair}\n5\n{short}\n6"])))
    assert got[1]["text"] == f"4\n5\n{short}\n6"


def test_passage_within_lines_goes(spark):
    shared = "It rained all day. Nobody went out! Why would they? 👍. The cat slept."
    texts = [f"One start. {shared} One end.", f"First line.\nOther start. {shared} Other end.\nLast line.", "By J. R. R. T. and A. B. C. D.", "For J. R. R. T. and A. B. C. E."]
    got = by_id(line_dedup.remove_repeated_lines(documents(spark, texts)))
    assert [got[i]["text"] for i in range(4)] == [texts[0], "First line.\nOther start. Other end.\nLast line.", *texts[2:]]
    assert (got[1]["n_lines"], got[1]["n_removed"]) == (3, 1)


def test_both_ways_to_cut_a_text_agree(spark):
    rng = random.Random(11)
    texts = ["".join(rng.choices(" .!?A1x\n", k=rng.randint(0, 30))) for _ in range(5000)]
    same = F.transform(F.split("text", f"\n|{line_dedup.SENTENCE_END}"), lambda x: F.trim(x)) == F.transform(
        F.split("text", line_dedup.QUICK_CUT), lambda x: F.trim(x))
    assert documents(spark, texts).where(~same).count() == 0
    wide = "一。二。三。"
    got = by_id(line_dedup.remove_repeated_lines(documents(spark, [wide, f"四。{wide}五"])))
    assert got[1]["text"] == "四。五"


def test_line_removal_of_repeated_and_missing_ids(spark):
    rows = [(None, "a\nb\nc"), (1, "a\nb\nc"), (1, "a\nb\nc"), (1, "d\ne\nf\ng"), (1, "h\na\nb\nc"), (2, "a\nb\nc")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = line_dedup.remove_repeated_lines(docs).select("doc_id", "text").collect()
    kept = sorted((r["doc_id"] or 0, r["text"]) for r in got)
    # Of two texts with one id, which is the first is settled by their hashes.
    assert kept[0] == (0, "a\nb\nc") and kept[-1] == (2, "") and (1, "d\ne\nf\ng") in kept
    assert kept[1:-1] in ([(1, "a\nb\nc")] * 2 + [(1, "d\ne\nf\ng"), (1, "h")], [(1, "")] * 2 + [(1, "d\ne\nf\ng"), (1, "h\na\nb\nc")])
    assert line_dedup.remove_repeated_lines(docs.limit(0)).count() == 0


def test_language_of_held_out_texts(spark):
    # Made-up languages: words over different letters that overlap in part.
    rng = random.Random(1)
    letters = {"xa": "abcdefg", "xb": "defghij", "xc": "aeimquy"}
    rows = [(i, " ".join("".join(rng.choices(letters[lang], k=rng.randint(2, 6))) for _ in range(30)), lang)
            for i, lang in enumerate(list(letters) * 40)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    model = language_id.fit_language_model(docs.where("doc_id < 60"))
    got = by_id(language_id.identify_languages(docs.drop("lang"), model))
    assert sum(got[i]["lang_pred"] == lang for i, _, lang in rows if i >= 60) >= 58
    odd = by_id(language_id.identify_languages(documents(spark, ODD_TEXTS), model))
    for i, t in enumerate(ODD_TEXTS):
        assert 0 <= odd[i]["score"] <= 1
        assert (odd[i]["lang_pred"] == "und") == (not any(c.isalpha() for c in t or ""))


def test_language_model_of_nothing(spark):
    docs = documents(spark, ["some text"])
    model = language_id.fit_language_model(docs.limit(0))
    assert language_id.identify_languages(docs, model).first()["lang_pred"] == "und"


def test_automaton_accepts_exactly_the_substrings():
    text = [1, 2, 1, 1, 2, 3, 1, 2]
    table = language_id.suffix_automaton(text, 4)
    inside = {tuple(text[a:b]) for a in range(len(text)) for b in range(a + 1, len(text) + 1)}
    for n in range(1, 6):
        for code in range(3 ** n):
            word, state = [code // 3 ** k % 3 + 1 for k in range(n)], 0
            for s in word:
                state = table[state, s] if state >= 0 else -1
            assert (state >= 0) == (tuple(word) in inside)


def test_tokens_equal_the_tokenizers_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    rng = random.Random(5)
    texts = ODD_TEXTS + random_texts(50) + [
        "don't WE'LL", "aaaaaaa!!!!!!", "<|endoftext|>hi<|startoftext|>", "ΟΔΟΣ x\x1cy", "१२ ½ 日本語 👍🏽", "é",
        "".join(rng.choices("abcdefghijklmnop", k=20_000))]
    encoded = bpe.encode_documents(documents(spark, texts), path)
    decoded = by_id(bpe.decode_documents(encoded, path))
    for i, row in by_id(encoded).items():
        ids = library.encode(texts[i] or "", add_special_tokens=False).ids
        assert row["ids"] == ids
        assert decoded[i]["text"] == library.decode(ids, skip_special_tokens=False)
    assert bpe.encode_documents(documents(spark, ["a"]).limit(0), path).count() == 0


def test_fingerprints_survive_an_edit(spark):
    texts = random_texts(300, vocabulary=3000) + ODD_TEXTS + ["same", "same"]
    got = by_id(syncmers.edit_robustness(documents(spark, texts)))
    assert len(got) == len(texts)
    for i, t in enumerate(texts):
        t, following = t or "", texts[i - 1] or ""
        edited = t[:len(t) - len(t) // 3] + following[:len(t) // 3]
        assert got[i]["n_chars"] == len(t)
        assert got[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= got[i]["near_edited"] <= 1 and 0 <= got[i]["near_next"] <= 1
    assert got[len(texts) - 1]["near_next"] == 1
    assert got[len(texts) - 1]["fingerprint"] == got[len(texts) - 2]["fingerprint"]
    long = [i for i in range(1, 300) if len(texts[i]) > 60 and texts[i] != texts[i - 1]]
    assert sum(got[i]["near_edited"] > got[i]["near_next"] for i in long) > 0.95 * len(long)


def test_fingerprints_stay_alike_after_an_insertion():
    texts = [t for t in random_texts(200, seed=8, vocabulary=3000) if len(t) > 150]
    prints = [syncmers.fingerprint(t) for t in texts]
    longer = [syncmers.fingerprint(t[:len(t) // 2] + "0123456789" * 4 + t[len(t) // 2:]) for t in texts]
    alike = [syncmers.likeness(a, b) for a, b in zip(prints, longer)]
    assert sum(alike) > 0.9 * len(texts) and min(alike) > 0.5


def test_fingerprints_of_few_and_repeated_rows(spark):
    assert syncmers.edit_robustness(documents(spark, ["alone with its own text"])).count() == 1
    assert syncmers.edit_robustness(documents(spark, ["a"]).limit(0)).count() == 0
    rows = spark.createDataFrame([(None, "a"), (1, "b"), (1, "b"), (1, "c")], "doc_id bigint, text string")
    assert syncmers.edit_robustness(rows).count() == 4


@pytest.fixture(scope="module")
def labelled():
    # Made up for the test: the insults stand for a lexicon to be learned.
    texts = random_texts(400, seed=9, vocabulary=2000)
    insults = ["blorft", "blorfted", "grumpkin"]
    return [(i, f"{t} {insults[i % 3]} {insults[i % 2]}" if i % 5 == 0 else f"{t} grumble", int(i % 5 == 0)) for i, t in enumerate(texts)]


def test_toxicity_of_held_out_texts(spark, labelled):
    rows = spark.createDataFrame(labelled, "doc_id bigint, text string, toxic int")
    lexicon = toxicity.fit_lexicon(rows, rows.where("doc_id < 300"))
    got = by_id(toxicity.score_toxicity(rows, lexicon))
    assert sum(got[i]["predicted"] == y for i, _, y in labelled if i >= 300) >= 97
    left = toxicity.without_toxic(rows, lexicon)
    assert left.columns == rows.columns and left.count() == sum(not r["predicted"] for r in got.values())
    disguised = documents(spark, ["what a B10RFT3D thing", "what a b1orft thing", "what a blоrft thing", "what a fine thing"] + ODD_TEXTS)
    seen = by_id(toxicity.score_toxicity(disguised, lexicon))
    assert [seen[i]["predicted"] for i in range(4)] == [1, 1, 1, 0]
    assert not any(seen[i + 4]["predicted"] for i in range(len(ODD_TEXTS)))


def test_toxicity_exceptions_and_empty_labels(spark):
    harmless = toxicity.Lexicon({"scun": 4.0}, {"scunthorpe": 4.0}, cut=0.01)
    matcher = harmless.matcher()
    assert harmless.density(matcher, "Scunthorpe, a town") == 0 < harmless.density(matcher, "you scunner")
    docs = documents(spark, ["a", None]).selectExpr("doc_id", "text", "cast(null as int) toxic")
    assert toxicity.score_toxicity(docs, toxicity.fit_lexicon(docs, docs)).where("score > 0").count() == 0
