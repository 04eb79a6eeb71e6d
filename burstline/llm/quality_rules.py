"""Quality rules whose cutoffs carry a guarantee against rejecting good documents.

For each stratum and rule every cutoff of a fixed grid is tried on labelled
documents.  A cutoff is allowed when the exact binomial upper bound on its share of
rejected good documents stays within the tolerated risk, with the error
probability divided by the number of cutoffs tried.  The strictest allowed one is used;
a stratum without enough labels gets none and rejects nothing.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burstline.sources.scratch import stored

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYMBOL = re.compile(r"[#*$%&|<>]")
# Each rule is a share of a document's words, characters or lines; higher is worse.
RULES = {
    "symbols": "n_symbols / greatest(word_chars, 1)",
    "repeats": "n_repeat_words / greatest(n_words, 1)",
    "dup_lines": "n_dup_lines / greatest(n_lines, 1)",
    "long_words": "word_chars / greatest(n_words, 1) / 100",
}


@dataclass(frozen=True)
class RiskConfig:
    """Tolerated share of good documents that a stratum's rules reject, error probability, and cutoffs a rule."""

    risk: float = 0.05
    delta: float = 0.05
    steps: int = 50


def upper_bound(rejected: int, n: int, delta: float) -> float:
    """Exact (Clopper-Pearson) upper bound on a share after ``rejected`` of ``n``, wrong with probability delta at most."""
    if rejected >= n:
        return 1.0
    low, high = rejected / n, 1.0
    for _ in range(50):
        p = (low + high) / 2
        logs = [math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1) + k * math.log(p) + (n - k) * math.log1p(-p)
                for k in range(rejected + 1)] if 0 < p < 1 else [0.0]
        top = max(logs)
        tail = top + math.log(sum(math.exp(x - top) for x in logs))
        low, high = (p, high) if tail > math.log(delta) else (low, p)
    return high


def text_measures(text: str | None) -> tuple[int, ...]:
    """Words, characters in words, symbols, repeated lines, words in repeated three-word windows, lines with a word."""
    text = text or ""
    words = WORD.findall(text)
    seen: set[str] = set()
    dup = lines = 0
    for line in text.split("\n"):
        if WORD.search(line):
            lines += 1
            dup += line in seen
            seen.add(line)
    windows = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(windows)) < len(windows):
        once: set = set()
        twice = {w for w in windows if w in once or once.add(w)}
        covered = 0  # words before this position are counted
        for i, w in enumerate(windows):
            if w in twice:
                repeated += i + 3 - max(i, covered)
                covered = i + 3
    return len(words), sum(map(len, words)), len(SYMBOL.findall(text)), dup, repeated, lines


def measures(docs: DataFrame) -> DataFrame:
    """doc_id, stratum and the counts of ``text_measures``; a null text counts as empty."""

    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines"]

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in parts:
            rows = pd.DataFrame([text_measures(t) for t in pdf["text"]], columns=names)
            yield pd.concat([pdf[["doc_id", "stratum"]].reset_index(drop=True), rows], axis=1)

    return docs.select("doc_id", "stratum", "text").mapInPandas(
        run, "doc_id long, stratum string, " + ", ".join(f"{n} long" for n in names))


def cutoffs(labelled: DataFrame, cfg: RiskConfig) -> dict[str, dict[str, float]]:
    """Allowed cutoff of each rule per stratum, from measured documents with a ``good`` column.

    Only a histogram comes to the driver: strata x rules x steps numbers.
    The rules share the tolerated risk, as each may reject other documents.
    """
    rule = F.explode(F.array(*(F.struct(F.lit(k).alias("rule"), F.expr(e).alias("x")) for k, e in RULES.items())))
    bins = (labelled.where("good").select("stratum", rule.alias("r"))
            .groupBy("stratum", "r.rule", F.least(F.floor(F.col("r.x") * cfg.steps), F.lit(cfg.steps)).alias("bin")).count())
    table: dict[tuple[str, str], dict[int, int]] = {}
    for s, r, b, n in bins.collect():
        table.setdefault((s, r), {})[b] = n
    strata = {s for s, _ in table}
    delta = cfg.delta / max(1, len(strata) * len(RULES) * cfg.steps)
    found: dict[str, dict[str, float]] = {}
    for (stratum, name), hist in table.items():
        n, rejected = sum(hist.values()), 0
        for b in range(cfg.steps, 0, -1):
            rejected += hist.get(b, 0)
            if upper_bound(rejected, n, delta) > cfg.risk / len(RULES):
                break
            found.setdefault(stratum, {})[name] = b / cfg.steps
    return found


def judge(docs: DataFrame, labels: DataFrame, stratum: str = "lang", cfg: RiskConfig = RiskConfig()) -> DataFrame:
    """Counts and verdict for every document.

    ``labels`` has doc_id and quality (1: good).  base_failed marks documents of fewer
    than 50 words or with over half their words in repeated windows; they
    are not kept.  A null stratum is one of its own.  Documents that occur twice get a row each.
    """
    own = stored(measures(docs.select("doc_id", "text", F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("stratum"))), "measures")
    own = own.withColumn("base_failed", F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words"))
    good = labels.where("quality is not null").groupBy("doc_id").agg((F.min("quality") == 1).alias("good"))
    limits = cutoffs(own.where("not base_failed").join(good, "doc_id"), cfg)
    rejected = F.lit(False)
    for name, rule in RULES.items():
        known = {s: x[name] for s, x in limits.items() if name in x}
        if known:
            limit = F.create_map(*(F.lit(v) for kv in known.items() for v in kv))[F.col("stratum")]
            rejected = rejected | F.coalesce(F.expr(rule) >= limit, F.lit(False))
    return own.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                      (~F.col("base_failed") & ~rejected).alias("kept"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality verdicts on ``documents``, with cutoffs from ``labels`` per language."""
    read = lambda t: spark.read.parquet(f"{data_dir}/{t}.parquet")
    return judge(read("documents"), read("labels"))
