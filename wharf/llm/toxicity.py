"""Toxicity scores from a learned lexicon, matched with spelling errors and weighed in context.

The lexicon comes from labelled documents: stems that stand in clearly more toxic than clean
ones.  A Levenshtein automaton runs over the lexicon's trie, one set of (trie node, errors) at a
time, so a word is compared with all terms at once and given up at the first letter that leads
nowhere.  Each hit is weighed by the words around it: other hits and direct address speak for
abuse, quotation marks and verbs of reporting for a quotation.  A logistic regression turns the
sums of a document into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wharf.llm.line_rules import word_windows
from wharf.llm.texts import words_of

#: Labelled rows that lexicon and regression are learned from, those with the smallest id hashes.
LABELLED_ROWS = 20_000
#: What a term of a lexicon needs: lengths, toxic documents, log odds, their z score.
TERM_LENGTHS, MIN_TOXIC, MIN_ODDS, MIN_Z = (4, 5, 6, 7), 4, 1.5, 4.0
#: Terms of this length match with one error.
LONG_TERM = 5
WINDOW = 8
REMEMBERED_WORDS = 400_000
EDGE = ".,;:!?\"'()[]{}<>|#$%&*_-~`“”«»„‘’"
QUOTES = frozenset("\"“”«»„")
#: English words that report speech, and that address the reader.
REPORTING = frozenset(["said", "says", "wrote", "called", "quoted", "quote", "reported", "claimed", "term", "word"])
ADDRESS = frozenset(["you", "your", "you're", "youre", "u"])
NONE, NEAR, EXACT = 0, 1, 2
N_SUMS = 6


class Lexicon(dict):
    """Level of each word asked for: no term at its start, one with a spelling error, or one as it is.

    Errors are a wrong, missing or extra letter after the first.
    """

    def __init__(self, terms: list[str]):
        super().__init__()
        self.children: list[dict[str, int]] = [{}]
        self.ends: list[int] = [0]
        for term in terms:
            node = 0
            for char in term:
                if char not in self.children[node]:
                    self.children[node][char] = len(self.children)
                    self.children.append({})
                    self.ends.append(0)
                node = self.children[node][char]
            self.ends[node] = len(term)
        self.steps: dict[tuple[frozenset, str], frozenset] = {}

    def step(self, state: frozenset, char: str) -> frozenset:
        """The (node, errors) pairs after one more letter of the word."""
        after = set()
        for node, errors in state:
            children = self.children[node]
            if char in children:
                after.add((children[char], errors))
            if not errors and node:
                after.add((node, 1))
                for child in children.values():
                    after.add((child, 1))
                    if char in self.children[child]:
                        after.add((self.children[child][char], 1))
        return frozenset(after)

    def __missing__(self, word: str) -> int:
        state, level = frozenset([(0, 0)]), NONE
        for char in word.strip(EDGE):
            key = (state, char)
            if key not in self.steps:
                self.steps[key] = self.step(state, char)
            state = self.steps[key]
            for node, errors in state:
                if self.ends[node] and not errors:
                    level = EXACT
                elif self.ends[node] >= LONG_TERM:
                    level = max(level, NEAR)
            if not state or level == EXACT:
                break
        self[word] = level
        return level

    def sums(self, text: str | None) -> list[float]:
        """What a text's hits add up to; zeros but for the length in a text without any."""
        words = (text or "").lower().split()
        if len(self) > REMEMBERED_WORDS:
            self.clear()
            self.steps.clear()
        levels = np.fromiter(map(self.__getitem__, words), np.int8, len(words))
        hits = np.flatnonzero(levels)
        exact, near, quoted, densest = 0.0, 0.0, 0.0, 0.0
        hit_sums = np.searchsorted(hits, [hits - WINDOW, hits + WINDOW + 1])
        for at, others in zip(hits.tolist(), (hit_sums[1] - hit_sums[0] - 1).tolist()):
            around = words[max(0, at - WINDOW): at + WINDOW + 1]
            told = words[at][0] in QUOTES or any(w in REPORTING for w in around)
            weight = (1.0 + 0.5 * min(others, 2) + 0.5 * any(w in ADDRESS for w in around)) * (0.3 if told else 1.0)
            quoted += told
            densest = max(densest, weight * (1.0 if levels[at] == EXACT else 0.3))
            if levels[at] == EXACT:
                exact += weight
            else:
                near += weight
        n = len(words)
        return [float(np.log1p(exact)), float(np.sqrt(100 * exact / (n + 5))), float(np.sqrt(100 * near / (n + 5))),
                densest, quoted / (1 + len(hits)), float(np.log1p(n))]


def labelled_texts(docs: DataFrame, labels: DataFrame, max_rows: int = LABELLED_ROWS) -> DataFrame:
    """``text`` and ``toxic`` of at most ``max_rows`` labels; being so few, they go to every task."""
    sample = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    return docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "toxic")


def learn_lexicon(docs: DataFrame, labels: DataFrame, max_rows: int = LABELLED_ROWS) -> list[str]:
    """All stems that mark toxic documents, strongest first; of the stems of one word the strongest.

    ``labels`` holds ``doc_id`` and ``toxic`` (0 or 1), one row per document.  Copies and near
    copies mostly share their smallest 5-word window and count once, else the words of one much
    repeated document would pass for terms.
    """
    rows = labelled_texts(docs, labels, max_rows).select(F.lower("text").alias("text"), "toxic").where("text is not null")
    words = rows.select("toxic", words_of(F.col("text")).alias("w"))
    single = (words.groupBy(F.coalesce(F.array_min(word_windows(F.col("w"))), F.xxhash64("w")).alias("_copy"))
                   .agg(F.min(F.struct("toxic", "w")).alias("r")).select("r.toxic", F.array_distinct("r.w").alias("w")))
    stems = F.array_distinct(F.flatten(F.transform("w", lambda w: F.transform(
        F.array(*[F.lit(n) for n in TERM_LENGTHS]), lambda n: F.substring(F.ltrim(w, F.lit(EDGE)), F.lit(1), n)))))
    single = single.select("toxic", F.filter(stems, lambda s: F.length(s) >= min(TERM_LENGTHS)).alias("stems"))
    totals = {r["toxic"]: r["count"] for r in single.groupBy("toxic").count().collect()}
    toxic, clean = totals.get(1, 0) + 1.0, totals.get(0, 0) + 1.0
    a, b = F.col("a") + 0.5, F.col("b") + 0.5
    odds = F.log(a / (toxic - a + 0.5)) - F.log(b / (clean - b + 0.5))
    error = F.sqrt(1 / a + 1 / b + 1 / (toxic - a + 0.5) + 1 / (clean - b + 0.5))
    found = (single.select("toxic", F.explode("stems").alias("stem")).groupBy("stem")
                   .agg(F.sum("toxic").alias("a"), F.sum(1 - F.col("toxic")).alias("b"))
                   .where(F.col("a") >= MIN_TOXIC).withColumns({"odds": odds, "z": odds / error})
                   .where((F.col("odds") >= MIN_ODDS) & (F.col("z") >= MIN_Z))
                   .orderBy(F.desc("z"), F.desc(F.length("stem")), "stem").collect())
    terms: dict[str, None] = {}
    beginnings: set[str] = set()
    for row in found:
        starts = [row["stem"][:n] for n in range(1, len(row["stem"]) + 1)]
        if row["stem"] not in beginnings and not any(s in terms for s in starts):
            terms[row["stem"]] = None
            beginnings.update(starts)
    return list(terms)


def sums_with(terms: list[str]) -> Column:
    """The context-weighed sums of ``text`` under a lexicon."""

    @F.pandas_udf("array<double>")
    def sums(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        lexicon = Lexicon(terms)
        for texts in batches:
            yield texts.map(lexicon.sums, na_action=None)

    return sums(F.col("text"))


@dataclass(frozen=True)
class Logistic:
    """Weights of standardised sums; the last is the constant."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> Logistic:
    """Ridge logistic regression by Newton steps; without both classes, their smoothed share."""
    mean, spread = (x.mean(axis=0), x.std(axis=0) + 1e-9) if len(x) else (np.zeros(N_SUMS), np.ones(N_SUMS))
    weights = np.zeros(N_SUMS + 1)
    weights[-1] = np.log((y.sum() + 0.5) / (len(y) - y.sum() + 0.5))
    if 0 < y.sum() < len(y):
        z = np.c_[(x - mean) / spread, np.ones(len(x))]
        penalty = np.diag([ridge] * N_SUMS + [1e-6])
        for _ in range(30):
            p = 1 / (1 + np.exp(-z @ weights))
            hessian = (z * (p * (1 - p))[:, None]).T @ z + penalty
            weights = weights + np.linalg.solve(hessian, z.T @ (y - p) - penalty @ weights)
    return Logistic(mean, spread, weights)


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = LABELLED_ROWS) -> tuple[list[str], Logistic]:
    """Lexicon and regression from ``labels`` (doc_id, toxic) and the texts of ``docs``."""
    terms = learn_lexicon(docs, labels, max_rows)
    rows = labelled_texts(docs, labels, max_rows).select(sums_with(terms).alias("sums"), "toxic").toPandas()
    x = np.stack(rows["sums"]) if len(rows) else np.zeros((0, N_SUMS))
    return terms, fit_logistic(x, rows["toxic"].to_numpy(float))


def add_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = LABELLED_ROWS) -> DataFrame:
    """``docs`` with ``score``, the probability of a toxic text; ``score`` and ``_sums`` are replaced.

    Without labels of both classes everyone's score is the smoothed share of toxic labels.
    """
    terms, model = fit_toxicity(docs, labels, max_rows)
    return docs.withColumn("_sums", sums_with(terms)).withColumn("score", score_sums(model, "_sums")).drop("_sums")


def score_sums(model: Logistic, sums: str) -> Column:
    """Probability of a toxic document from its sums."""
    terms = [(F.col(sums)[i] - float(m)) / float(s) * float(w) for i, (m, s, w) in enumerate(zip(model.mean, model.spread, model.weights))]
    return 1 / (1 + F.exp(-(sum(terms, F.lit(float(model.weights[-1]))))))
