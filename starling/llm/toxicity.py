"""Toxicity by a weighted lexicon, matched with an Aho-Corasick automaton.

Texts are folded first: homoglyphs become Latin letters, and digits written for
letters become those letters. Every lexicon term carries a weight learned from
labelled documents. Phrases in which a term is harmless are exceptions. The sum
of weights is normalised by the text's length and mapped to a probability.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.llm.common import saved
from starling.llm.folding import FOLD_DIGITS, SIGN_LETTERS

# The fit reads this many labelled documents at most, chosen by a hash of doc_id.
SAMPLE_DOCS = 40_000
MAX_TERMS = 5_000
MIN_DOCS = 3
# Least log-likelihood ratio of a term's link with the label; chance words stay below.
MIN_EVIDENCE = 25.0
# Harmless phrases with a word that is an insult elsewhere.
EXCEPTIONS = ("trash can", "trash bag", "trash bin", "white trash bag", "clown fish", "pond scum", "soap scum")
LETTERS = re.compile(r"[^\W\d_]+")
# Digits are letters in disguise only beside letters; numbers on their own are no words.
NUMBERS = r"\b[0-9]+\b"
NUMBER = re.compile(NUMBERS)
SIGNS = re.compile(r"[@$!](?=[^\W\d_])")


@dataclass(frozen=True)
class Lexicon:
    """Term weights, exception phrases, and the intercept and slopes of the score."""

    weights: dict[str, float]
    exceptions: tuple[str, ...] = EXCEPTIONS
    slopes: tuple[float, ...] = (-4.0, 1.0, 1.0)


def fold_words(text: str | None) -> list[str]:
    folded = NUMBER.sub(" ", text or "").translate(FOLD_DIGITS).lower()
    return LETTERS.findall(SIGNS.sub(lambda m: SIGN_LETTERS[m[0]], folded))


def _automaton(lexicon: Lexicon) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for term, weight in lexicon.weights.items():
        automaton.add_word(f" {term} ", (len(term), weight))
    for phrase in lexicon.exceptions:
        automaton.add_word(f" {' '.join(fold_words(phrase))} ", (len(phrase), None))
    if len(automaton):
        automaton.make_automaton()
    return automaton


def _weigh(automaton: ahocorasick.Automaton, text: str | None) -> tuple[float, int]:
    """Sum of the weights of the terms found outside exception phrases, and the number of words."""
    words = fold_words(text)
    if not len(automaton):
        return 0.0, len(words)
    hits = list(automaton.iter(f" {' '.join(words)} "))
    spared = sorted((end - n, end) for end, (n, weight) in hits if weight is None)
    starts = [start for start, _ in spared]
    # The furthest end of an exception that starts here or earlier.
    reach = list(accumulate((end for _, end in spared), max))

    def harmless(start: int, end: int) -> bool:
        before = bisect_right(starts, start)
        return before > 0 and reach[before - 1] >= end

    total = sum(weight for end, (n, weight) in hits if weight is not None and not harmless(end - n, end))
    return total, len(words)


def _features(total: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Constant, weight per square root of length, and the weight itself damped."""
    return np.stack([np.ones(len(total)), total / np.sqrt(words + 1), np.log1p(total)], axis=1)


def _weighed(lexicon: Lexicon, with_score: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton(lexicon)
        for batch in batches:
            found = np.array([_weigh(automaton, t.as_py()) for t in batch.column("text")], float).reshape(-1, 2)
            if with_score:
                score = 1 / (1 + np.exp(-_features(*found.T) @ np.array(lexicon.slopes)))
                yield pa.record_batch([batch.column("doc_id"), pa.array(score)], ["doc_id", "score"])
            else:
                columns = [batch.column("toxic"), *(pa.array(c) for c in found.T)]
                yield pa.record_batch(columns, ["toxic", "total", "words"])

    return run


def _fit(x: np.ndarray, y: np.ndarray, rounds: int = 30, ridge: float = 0.1) -> tuple[float, ...]:
    """Logistic regression by Newton's method."""
    beta = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(beta))
        beta = beta + np.linalg.solve(hessian, x.T @ (y - p) - ridge * beta)
    return tuple(map(float, beta))


def learn_lexicon(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS) -> Lexicon:
    """Learn terms and score from the documents that ``labels`` (doc_id, toxic) marks with 0 or 1."""
    marked = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", F.col("toxic").cast("int"))
    # At most sample_docs rows of two numbers, so the broadcast is bounded.
    sample = marked.distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_docs)
    rows = saved(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "toxic"), "toxicity-sample")
    source, target = ("".join(x) for x in ([chr(c) for c in FOLD_DIGITS], FOLD_DIGITS.values()))
    terms = F.array_distinct(F.split(F.lower(F.translate(F.regexp_replace("text", f"(?U){NUMBERS}", " "), source, target)), r"[^\p{L}]+"))
    totals = rows.agg(F.count_if(F.col("toxic") == 1).alias("t"), F.count_if(F.col("toxic") == 0).alias("c")).first()
    counts = (
        rows.select("toxic", F.explode(terms).alias("term"))
        .where("term != ''")
        .groupBy("term")
        .agg(F.count_if(F.col("toxic") == 1).alias("t"), F.count_if(F.col("toxic") == 0).alias("c"))
    )
    share = totals["t"] / max(1, totals["t"] + totals["c"])
    weight = F.log((F.col("t") + 0.5) / (totals["t"] + 1)) - F.log((F.col("c") + 0.5) / (totals["c"] + 1))
    n, inside = F.col("t") + F.col("c"), F.col("t") / (F.col("t") + F.col("c"))
    likely = 2 * (
        F.col("t") * F.log(inside / F.lit(max(share, 1e-9)))
        + F.when(F.col("c") > 0, F.col("c") * F.log((F.col("c") / n) / F.lit(max(1 - share, 1e-9)))).otherwise(0)
    )
    chosen = (
        counts.where((F.col("t") >= MIN_DOCS) & (inside > share))
        .select("term", weight.alias("weight"), likely.alias("evidence"))
        .where((F.col("evidence") >= MIN_EVIDENCE) & (F.col("weight") > 1))
        .orderBy(F.desc("evidence"), "term")
        .limit(MAX_TERMS)
    )
    lexicon = Lexicon({r["term"]: r["weight"] for r in chosen.collect()})
    fitted = rows.mapInArrow(_weighed(lexicon, False), "toxic int, total double, words double").toPandas()
    if fitted["toxic"].nunique() < 2:
        return lexicon
    x = _features(fitted["total"].to_numpy(), fitted["words"].to_numpy())
    return Lexicon(lexicon.weights, lexicon.exceptions, _fit(x, fitted["toxic"].to_numpy(float)))


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Toxicity score from 0 to 1 of every whole text.

    Needs ``doc_id`` and ``text``; other columns are ignored. One row per input
    row, repeated rows included. Null and empty texts get the score of a text
    without a term.
    """
    return docs.select("doc_id", "text").mapInArrow(_weighed(lexicon, True), "doc_id long, score double")
