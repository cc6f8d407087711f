"""Mixing sources to target weights by iterative proportional fitting.

Documents fall into cells by source, language and topic.  Raking scales the
token weight of the cells to the target shares of each of the three in turn,
over and over, until all three hold at once.  The targets add up to a stated
share of all tokens, and a cell that would have to give more than it has is kept
whole.  Documents are then sampled with the probability that their cell's weight
calls for.
"""

from __future__ import annotations

import warnings
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbside.llm.common import saved

MARGINS = ("source", "lang", "topic")
TOLERANCE = 1e-4
BROADCAST_CELLS = 200_000
KEPT_SHARE = 0.6

# What a document is about, by the first pattern it contains.
TOPICS = {
    "licensing": r"(?i)licen[cs]ed? under|released under|all rights reserved",
    "contact": r"[\w.+-]+@[\w-]+\.[\w.]+|\+?\d[\d ()-]{7,}\d",
    "emphatic": r"!!",
}
# Share of a value in the mix: its share of all tokens to this power, scaled to one.  Below 1 it favours small ones.
FLATTENING = {"source": 0.7, "lang": 0.9, "topic": 0.9}


def topic_of(text: Column, topics: Mapping[str, str] = TOPICS) -> Column:
    out = F.lit("general")
    for name, pattern in reversed(topics.items()):
        out = F.when(text.rlike(pattern), F.lit(name)).otherwise(out)
    return out


def token_count(text: Column) -> Column:
    """Runs of characters other than white space, one at least, so that every document has weight."""
    return F.greatest(F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)), F.lit(1)).cast("bigint")


def filled(cells: DataFrame, goal: Column, within: str | None = None) -> DataFrame:
    """Scale ``rate`` so that the weights add up to ``goal`` in each group of equal ``within``.

    The weight of a row is ``tokens * least(rate, 1)``: rows whose rate passes 1
    are whole and the others make up the rest.  With the k largest rates taken
    as whole, the scale would be (goal - their tokens) / (tokens * rate of the
    others); the right k is the one that gives the largest scale.
    """
    group = Window.partitionBy(F.col(within) if within else F.lit(0))
    upward = group.orderBy("rate").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = F.sum("tokens").over(group) - F.sum("tokens").over(upward)
    scale = (goal - whole) / F.sum(F.col("tokens") * F.col("rate")).over(upward)
    return (cells.withColumn("scale", scale).withColumn("rate", F.col("rate") * F.max("scale").over(group)).drop("scale"))


def weight() -> Column:
    return F.col("tokens") * F.least("rate", F.lit(1.0))


def flattened_targets(cells: DataFrame, margin: str, power: float, budget: float) -> DataFrame:
    """``margin, target``: tokens of each value in a mix of ``budget`` tokens.

    They go with the value's tokens to the ``power``, but never above what it has.
    """
    sums = cells.groupBy(margin).agg(F.sum("tokens").alias("tokens"))
    sized = sums.withColumn("rate", F.pow(F.col("tokens").cast("double"), F.lit(power - 1)))
    return filled(sized, F.lit(budget)).select(margin, weight().alias("target"))


def rake(cells: DataFrame, targets: Mapping[str, DataFrame], tolerance: float = TOLERANCE, max_sweeps: int = 100) -> DataFrame:
    """Add ``weight`` to ``cells`` (margin columns and ``tokens``): tokens to take that sum to each target.

    No cell gives more tokens than it has; the others make up for it.  Targets
    may contradict each other; the last one is then met, the others nearly.
    Stops when a sweep moves no weight by more than ``tolerance`` of the targets
    it counts for, or after ``max_sweeps`` with a warning.
    """
    names = cells.columns
    for margin, shares in targets.items():
        goal = shares.select(F.col(margin).alias("value"), F.col("target").alias(f"{margin}_target"))
        cells = cells.join(goal, F.col(margin).eqNullSafe(F.col("value"))).drop("value")
    cells = saved(cells.withColumn("rate", F.lit(1.0)))
    smallest = F.least(*[F.col(f"{m}_target") for m in targets])
    for _ in range(max_sweeps):
        cells = cells.withColumn("before", weight())
        for margin in targets:
            cells = filled(cells, F.col(f"{margin}_target"), margin)
        cells = saved(cells)
        moved = cells.agg(F.max(F.abs(weight() - F.col("before")) / smallest)).first()[0]
        cells = cells.drop("before")
        if (moved or 0) <= tolerance:
            break
    else:
        warnings.warn(f"Weights still moved by {moved:.2g} of a target after {max_sweeps} sweeps; targets may be missed")
    return cells.select(*names, weight().alias("weight"))


def described(docs: DataFrame, *others: str | Column) -> DataFrame:
    """``others, source, lang, topic, n_tokens`` of every document.

    The topic is that of the column ``topic`` if there is one, else it is found in the text.
    """
    topic = F.col("topic").cast("string") if "topic" in docs.columns else topic_of(F.coalesce("text", F.lit("")))
    return docs.select(*others, "source", "lang", topic.alias("topic"), token_count(F.col("text")).alias("n_tokens"))


def with_probability(rows: DataFrame, rates: DataFrame) -> DataFrame:
    same = [F.col(m).eqNullSafe(F.col(f"cell_{m}")) for m in MARGINS]
    return rows.join(rates, same[0] & same[1] & same[2]).drop(*[f"cell_{m}" for m in MARGINS])


def cell_rates(rows: DataFrame, powers: Mapping[str, float], kept_share: float) -> DataFrame:
    """``cell_source, cell_lang, cell_topic, probability`` for a mix of ``kept_share`` of all tokens."""
    cells = saved(rows.groupBy(*MARGINS).agg(F.sum("n_tokens").alias("tokens")))
    size = cells.agg(F.count(F.lit(1)).alias("n"), F.sum("tokens").alias("tokens")).first()
    few = size["n"] <= BROADCAST_CELLS
    if few:
        cells = cells.coalesce(1)
    budget = kept_share * (size["tokens"] or 0)
    raked = rake(cells, {m: flattened_targets(cells, m, powers[m], budget) for m in MARGINS})
    rates = raked.select(*[F.col(m).alias(f"cell_{m}") for m in MARGINS], (F.col("weight") / F.col("tokens")).alias("probability"))
    return F.broadcast(rates) if few else rates


def is_drawn(seed: int, *key: str | Column) -> Column:
    """Whether a row is selected, by its ``probability`` and the hash of its key."""
    chance = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key), 11) / F.lit(float(1 << 53))).cast("double")
    return chance < F.col("probability")


def sample_documents(docs: DataFrame, powers: Mapping[str, float] = FLATTENING, seed: int = 0, kept_share: float = KEPT_SHARE) -> DataFrame:
    """The rows of ``docs`` that ``mix_documents`` selects, with all their columns.

    Each row is judged by itself: one without an id is drawn by its text.
    """
    rates = cell_rates(described(docs), powers, kept_share)
    text_without_id = F.when(F.col("row.doc_id").isNull(), F.col("row.text"))  # a null leaves the hash of the id as it is
    rows = described(docs, F.struct(*docs.columns).alias("row"))  # kept apart from the columns added here
    return with_probability(rows, rates).where(is_drawn(seed, "row.doc_id", text_without_id)).select("row.*")


def mix_documents(docs: DataFrame, powers: Mapping[str, float] = FLATTENING, seed: int = 0, kept_share: float = KEPT_SHARE) -> DataFrame:
    """``doc_id, source, lang, topic, n_tokens, probability, is_selected`` of every document.

    Takes ``doc_id, text, source, lang`` and, if there is one, ``topic``; other columns are ignored.  The mix is
    expected to hold ``kept_share`` of all tokens.  Its target shares are those of
    the tokens at hand, flattened by ``powers``; what is too rare to reach its
    share without repeating a document is kept whole.  A null source or language
    is a value of its own, and null and empty texts weigh one token.  Selection
    depends on the id and ``seed`` alone; rows that repeat an id are selected
    alike if in one cell.
    """
    rows = saved(described(docs, "doc_id"))
    return with_probability(rows, cell_rates(rows, powers, kept_share)).select(
        "doc_id", *MARGINS, "n_tokens", "probability", is_drawn(seed, "doc_id").alias("is_selected"))
