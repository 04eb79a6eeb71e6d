"""Toxicity scores from a word list that also catches misspellings.

Terms and word stems that mark abuse are learned from labelled documents and
kept in a trie.  A Levenshtein automaton runs over the trie, so one pass over a
word's letters tells whether it lies within one edit of any term.  Each match is
read in its window of words: inside quotation marks it counts as
quotation, otherwise as abuse, and a logistic model weighs the counts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORD = re.compile(r"[^\W\d_]+")
OPENING, CLOSING = re.compile(r"(?:^|\s)[\"'“‘«„]"), re.compile(r"[\"'”’»“](?:\W|$)")
REMEMBERED = 400_000
COUNTED = 200_000  # distinct terms that a task holds before it passes their counts on


@dataclass(frozen=True)
class ToxicityConfig:
    """``samples``: most labelled documents a class that learning uses.

    A term of the word list occurs in ``support`` toxic samples at least and ``lift`` times as often there as elsewhere.  ``fuzzy``: least length of a
    term that may be misspelled.  ``window``: words on either side of a match in which quotation marks count.
    """

    samples: int = 6000
    support: int = 5
    lift: float = 20.0
    fuzzy: int = 5
    window: int = 8


class TermAutomaton(dict):
    """Levenshtein automaton of one edit over a trie of terms; maps a word to 0 (none), 1 (exact) or 2 (misspelled).

    A state is the set of trie nodes reached with no or one edit.  States
    and words are worked out when first seen and remembered within a bound.
    """

    def __init__(self, terms: dict[str, bool], fuzzy: int):
        """terms: True if the term is a stem, which any ending may follow."""
        self.children: list[dict[str, int]] = [{}]
        self.ends: list[int] = [0]  # 1: a whole word ends here, 2: a stem
        self.long: list[bool] = [False]
        for term, stem in terms.items():
            node = 0
            for c in term:
                if c not in self.children[node]:
                    self.children[node][c] = len(self.children)
                    self.children.append({})
                    self.ends.append(0)
                    self.long.append(False)
                node = self.children[node][c]
            self.ends[node] = max(self.ends[node], 1 + stem)
            self.long[node] = len(term) >= fuzzy
        self.states: dict[frozenset, int] = {}
        self.sets: list[frozenset] = []
        self.steps: list[dict[str, int]] = []
        self.results: list[tuple[int, int]] = []
        self.start = self._state({(0, 0)})

    def _state(self, places: set[tuple[int, int]]) -> int:
        places |= {(child, 1) for node, edits in places if not edits for child in self.children[node].values()}  # a letter is missing
        key = frozenset(p for p in places if not (p[1] and (p[0], 0) in places))
        if key not in self.states:
            ends = lambda kind: min((1 + e for n, e in key if self.ends[n] >= kind and (not e or self.long[n])), default=0)
            self.states[key] = len(self.sets)
            self.sets.append(key)
            self.steps.append({})
            self.results.append((ends(1), ends(2)))
        return self.states[key]

    def _step(self, state: int, c: str) -> int:
        new = set()
        for node, edits in self.sets[state]:
            below = self.children[node]
            if c in below:
                new.add((below[c], edits))
            if not edits:
                new.add((node, 1))  # one letter too many
                new.update((child, 1) for child in below.values())  # another letter
        return self._state(new)

    def __missing__(self, word: str) -> int:
        state, stem = self.start, 0
        for c in word:
            following = self.steps[state].get(c)
            if following is None:
                following = self.steps[state][c] = self._step(state, c)
            state = following
            if not self.sets[state]:
                break
            if found := self.results[state][1]:
                stem = min(stem or found, found)
        whole = self.results[state][0]
        if len(self) > REMEMBERED:
            self.clear()
        result = self[word] = min(whole or 3, stem or 3) % 3
        return result


def match_counts(text: str | None, terms: TermAutomaton, window: int) -> list[int]:
    """Exact and misspelled matches outside quotation, then inside it."""
    counts = [0, 0, 0, 0]
    low = (text or "").lower()
    kinds = list(map(terms.__getitem__, WORD.findall(low)))
    if any(kinds):
        places = list(WORD.finditer(low))
        for i, kind in enumerate(kinds):
            if kind:
                before = low[places[max(0, i - window)].start() - 1 if i > window else 0 : places[i].start()]
                after = low[places[i].end() : places[min(len(places) - 1, i + window)].end() + 1]
                quoted = len(OPENING.findall(before)) > len(CLOSING.findall(before)) and CLOSING.search(after)
                counts[kind - 1 + 2 * bool(quoted)] += 1
    return counts


@dataclass
class ToxicityModel:
    terms: dict[str, bool]
    weights: np.ndarray
    cfg: ToxicityConfig

    def score(self, counts: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(features(counts) @ self.weights, -30, 30)))


def features(counts: np.ndarray) -> np.ndarray:
    counts = np.asarray(counts, float).reshape(-1, 4)
    return np.hstack([np.ones((len(counts), 1)), counts > 0, np.log1p(counts)])


def _sample(docs: DataFrame, labels: DataFrame, learn: Column, cfg: ToxicityConfig) -> tuple[DataFrame, dict[int, float]]:
    """Texts of the sampled labelled documents, and how many documents each sample of a class stands for."""
    own = labels.where(learn).where("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    # A sorted limit for each class, so tasks pass on no more than the sample.
    clean, toxic = (own.where(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(cfg.samples) for k in (0, 1))
    chosen = clean.union(toxic)
    share = {t: max(1.0, n / cfg.samples) for t, n in own.groupBy("toxic").count().collect()}
    # Two classes of cfg.samples ids at most.
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("toxic", "text"), share


def _term_counts(sample: DataFrame) -> DataFrame:
    """(term, stem, toxic, n): sampled documents of each class that hold the word or a word with that stem.

    A task passes its counts on in parts, so a term may have several rows.
    """
    table = lambda found: pd.DataFrame([(*k, n) for k, n in found.items()], columns=["term", "stem", "toxic", "n"])

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter = Counter()
        for pdf in parts:
            for toxic, text in zip(pdf["toxic"], pdf["text"], strict=True):
                words = set(WORD.findall((text or "").lower()))
                stems = {w[:k] for w in words for k in range(4, min(8, len(w)))}
                found.update([(w, False, toxic) for w in words if len(w) > 2] + [(s, True, toxic) for s in stems])
                if len(found) > COUNTED:
                    yield table(found)
                    found.clear()
        yield table(found)

    return sample.mapInPandas(run, "term string, stem boolean, toxic int, n long")


def learn_terms(sample: DataFrame, cfg: ToxicityConfig) -> dict[str, bool]:
    """The word list: terms far commoner in toxic samples, the most frequent first.  Copies of a text count once."""
    sample = sample.dropDuplicates(["toxic", "text"])
    sizes = dict(sample.groupBy("toxic").count().collect())
    if len(sizes) < 2:
        return {}
    ratio = (F.col("pos") / sizes[1]) / ((F.col("neg") + 0.5) / sizes[0])
    side = lambda k: F.sum(F.when(F.col("toxic") == k, F.col("n")).otherwise(0))
    rows = (_term_counts(sample).groupBy("term", "stem").agg(side(1).alias("pos"), side(0).alias("neg"))
            .where((F.col("pos") >= cfg.support) & (ratio >= cfg.lift))
            .orderBy(F.desc("pos"), F.length("term").desc(), "stem", "term").collect())
    terms: dict[str, bool] = {}
    longer: set[tuple[str, int]] = set()  # beginnings of the terms so far, with the number of toxic samples
    for r in rows:
        covered = any(terms.get(r.term[:k]) for k in range(4, len(r.term) + 1))
        # A stem that says no more than a longer term already in the list is left out.
        if not covered and not (r.stem and (r.term, r.pos) in longer):
            terms[r.term] = r.stem
            longer.update((r.term[:k], r.pos) for k in range(4, len(r.term) + 1))
    return terms


def train(docs: DataFrame, labels: DataFrame, learn: Column, cfg: ToxicityConfig = ToxicityConfig()) -> ToxicityModel:
    """Terms and weights from labelled rows that match ``learn``; without both classes every document scores 0."""
    sample, share = _sample(docs, labels, learn, cfg)
    terms = learn_terms(sample, cfg)
    if not terms:
        return ToxicityModel({}, np.array([-30.0] + [0.0] * 8), cfg)

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton = TermAutomaton(terms, cfg.fuzzy)
        for pdf in parts:
            yield pd.DataFrame({"toxic": pdf["toxic"], "counts": [match_counts(t, automaton, cfg.window) for t in pdf["text"]]})

    rows = sample.mapInPandas(run, "toxic int, counts array<long>").groupBy("toxic", "counts").count().collect()
    x, y = features(np.array([r["counts"] for r in rows])), np.array([r.toxic for r in rows], float)
    n = np.array([r["count"] * share[r.toxic] for r in rows])
    w = np.zeros(x.shape[1])
    for _ in range(30):  # Newton's method with a small ridge
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x * (n * p * (1 - p))[:, None]).T @ x + 0.5 * np.eye(len(w)), x.T @ (n * (y - p)) - 0.5 * w)
    return ToxicityModel(terms, w, cfg)


def scorer(spark: SparkSession, model: ToxicityModel):
    """A column function from text to score; null and empty texts score as texts without a match."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def toxicity(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        m = shared.value
        automaton = TermAutomaton(m.terms, m.cfg.fuzzy)
        for texts in parts:
            yield pd.Series(m.score(np.array([match_counts(t, automaton, m.cfg.window) for t in texts])))

    return toxicity


def without_toxic(docs: DataFrame, labels: DataFrame, cfg: ToxicityConfig = ToxicityConfig()) -> DataFrame:
    """The documents that are likelier clean than toxic, by a model of all labels."""
    return docs.where(scorer(docs.sparkSession, train(docs, labels, F.lit(True), cfg))("text") < 0.5)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each of ``documents``; a fifth of the ``labels``, chosen by id, is held out from learning."""
    docs, labels = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scored = docs.select("doc_id", scorer(spark, train(docs, labels, ~held_out))("text").alias("score"))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
