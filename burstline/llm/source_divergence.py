"""How far the vocabularies of a language's sources lie apart, by exact chi-square-like distances.

Tasks split texts into terms and add up their occurrences and documents, so only one row for each
term of a source leaves them.  All shares are whole numbers of billionths, so sums don't depend on the order of rows.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from burstline.sources.scratch import stored

# Letters A-Z and all characters beyond ASCII.
TERM = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class DivergenceConfig:
    """``top``: terms listed for each source.  ``held``: distinct terms that a task holds before it passes its counts on."""

    top: int = 200
    held: int = 400_000


_USES = "lang string, source string, term string, docs long, n long"


def term_uses(docs: DataFrame, held: int) -> DataFrame:
    """Occurrences n of each term by language and source, and the rows of ``docs`` that have it, added up within tasks."""
    split = re.compile(TERM.encode("ascii")).findall  # in UTF-8 all characters beyond ASCII are bytes beyond it

    def rows(found: dict) -> pa.RecordBatch:
        sizes = [len(n) for _, n in found.values()]
        langs, sources = (pa.array([k[i] for k in found], pa.string()).take(pa.array(np.repeat(np.arange(len(sizes)), sizes))) for i in range(2))
        terms = pa.array([t for _, n in found.values() for t in n], pa.binary()).cast(pa.string())
        have = pa.array([have[t] for have, n in found.values() for t in n], pa.int64())
        return pa.RecordBatch.from_arrays([langs, sources, terms, have, pa.array([x for _, n in found.values() for x in n.values()], pa.int64())],
                                          names=["lang", "source", "term", "docs", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = defaultdict(lambda: (Counter(), Counter())), 0
        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            for text, lang, source in zip(texts, *(batch.column(c).to_pylist() for c in ("lang", "source")), strict=True):
                have, n = found[lang, source]
                terms = split(text.as_py().lower())  # of bytes, only A-Z change
                size -= len(n)
                n.update(terms)
                have.update(set(terms))
                size += len(n)
                if size > held:
                    yield rows(found)
                    found.clear()
                    size = 0
        yield rows(found)

    return docs.select("text", "lang", "source").mapInArrow(run, _USES)


def term_counts(docs: DataFrame, sources: DataFrame, cfg: DivergenceConfig) -> DataFrame:
    """(lang, term, uses): occurrences n by source number ``at`` of the terms that three documents of a language have at least."""
    everywhere = F.sum("docs").over(Window.partitionBy("lang", "term"))
    kept = term_uses(docs, cfg.held).withColumn("docs", everywhere).where("docs >= 3")
    uses = kept.groupBy("lang", "term", "source").agg(F.sum("n").alias("n")).join(sources, ["lang", "source"])
    return uses.groupBy("lang", "term").agg(F.collect_list(F.struct("at", "n")).alias("uses"))  # one entry a source


def share(n: np.ndarray, whole: np.ndarray | int) -> np.ndarray:
    """``n`` + 1 of ``whole`` in billionths, rounded down, and one.  Three digits at a time, so that no product overflows."""
    left, out = n + 1, 0
    for _ in range(3):
        digits, left = np.divmod(left * 1000, whole)
        out = out * 1000 + digits
    return out + 1


def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Squared difference of two shares by the second, rounded down."""
    return (p - q) ** 2 // q


def pair_sums(counts: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """Distance of each source (row) from each other one (column), summed over the terms that are the rows of ``counts``.

    Where both lack a term, their distance is always the same, so such terms are only counted.
    """
    has, p, none = counts > 0, share(counts, whole), share(np.zeros_like(whole), whole)
    lacks = (~has).astype(float)
    out = (lacks.T @ lacks).astype(np.int64) * distance(none[:, None], none)
    for i in range(len(whole)):
        rows = has[:, i]
        own = p[rows, i, None]
        out[i] += distance(own, p[rows]).sum(0)
        out[:, i] += np.where(has[rows], 0, distance(none, own)).sum(0)
    return out


def compare(terms: DataFrame, top: int) -> DataFrame:
    """(lang, at, other, item, value): parts of the distances between sources ``at`` and ``other``, and terms that ``at`` uses more than its language.

    Of these terms a task leaves out those that ``top`` others of its own surpass.  ``totals`` holds the occurrences of all terms by source.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, best = {}, {}
        for batch in batches:
            langs = batch.column("lang").dictionary_encode()
            codes = langs.indices.to_numpy()
            for code, lang in enumerate(langs.dictionary.to_pylist()):
                rows = np.flatnonzero(codes == code)
                totals = np.array(batch.column("totals")[rows[0]].as_py(), np.int64)
                whole = totals + batch.column("terms")[rows[0]].as_py()
                step = max(1, (1 << 20) // len(totals))
                for part in (rows[i : i + step] for i in range(0, len(rows), step)):
                    some = batch.take(pa.array(part))
                    uses = some.column("uses")
                    row = np.repeat(np.arange(len(part)), uses.value_lengths().to_numpy())
                    at, n = (x.to_numpy() for x in uses.flatten().flatten())
                    counts = np.zeros((len(part), len(totals)), np.int64)
                    counts[row, at] = n
                    sums[lang] = sums.get(lang, 0) + pair_sums(counts, whole)
                    p, q = share(n, whole[at]), share(counts.sum(1), totals.sum() + whole[0] - totals[0])[row]
                    value = np.where(p > q, distance(p, q), -1)
                    keep = np.zeros(len(n), bool)
                    for i in range(len(totals)):
                        mine = np.flatnonzero((at == i) & (p > q))
                        known = np.sort(np.append(best.get((lang, i), value[:0]), value[mine]))[-top:]
                        best[lang, i] = known
                        keep[mine] = value[mine] >= (known[0] if len(known) else 0)
                    yield table(lang, at[keep], None, some.column("term").take(pa.array(row[keep])), value[keep])
        for lang, found in sums.items():
            one, two = np.indices(found.shape).reshape(2, -1)
            yield table(lang, one, two, None, found.reshape(-1))

    def table(lang: str, at: np.ndarray, other: np.ndarray | None, item: pa.Array | None, value: np.ndarray) -> pa.RecordBatch:
        n = len(at)
        return pa.RecordBatch.from_arrays([
            pa.repeat(pa.scalar(lang, pa.string()), n), pa.array(at, pa.int32()), pa.nulls(n, pa.int32()) if other is None else pa.array(other, pa.int32()),
            pa.nulls(n, pa.string()) if item is None else item, pa.array(value, pa.int64())], names=["lang", "at", "other", "item", "value"])

    return terms.mapInArrow(run, "lang string, at int, other int, item string, value long")


def divergence(docs: DataFrame, cfg: DivergenceConfig = DivergenceConfig()) -> DataFrame:
    """(lang, source, part, item, value, rank) for every source of each language in ``docs`` (doc_id, text, lang, source).

    Part ``pair`` ranks the language's other sources by their distance, part ``term`` the terms that the source uses more than its language
    does.  Nulls count as empty strings.  Among equal values the smaller item ranks first.  A language without a
    term that three documents have gives distances of 0.  Rows that repeat a doc_id are documents of their own.
    A task holds one number for each pair of a language's sources, as many as the result has rows.
    """
    docs = docs.select("doc_id", *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")))
    number = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    sources = stored(docs.select("lang", "source").distinct().withColumn("at", number), "sources")
    terms = stored(term_counts(docs, sources, cfg), "term-counts")
    totals = terms.select("lang", F.inline("uses")).groupBy("lang", "at").agg(F.sum("n").alias("n"))
    totals = sources.join(totals, ["lang", "at"], "left").fillna(0, ["n"]).groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("at", "n")))["n"].alias("totals"))
    sizes = stored(terms.groupBy("lang").agg(F.count("*").alias("terms")).join(totals, "lang"), "sizes")
    found = stored(compare(terms.join(sizes, "lang"), cfg.top), "distances")
    other = sources.withColumnsRenamed({"source": "item", "at": "other"})
    sums = found.where("other is not null").groupBy("lang", "at", "other").agg(F.sum("value").alias("value"))
    pairs = sources.join(other, "lang").where("at <> other").join(sums, ["lang", "at", "other"], "left").fillna(0, ["value"])
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = lambda part, df: df.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))
    above = found.where("other is null").join(sources, ["lang", "at"])
    return ranked("pair", pairs).unionByName(ranked("term", above).where(F.col("rank") <= cfg.top))


def document_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divergence between the sources of ``documents``, by language."""
    return divergence(spark.read.parquet(f"{data_dir}/documents.parquet"))
