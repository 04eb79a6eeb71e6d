"""Near-duplicate documents by SetSketch registers.

A document's sketch holds, per register, the truncated logarithm of the
smallest of one exponential value per shingle.  Sketches of two sets merge by
the register-wise maximum, and equal registers become likelier the more two
sets share.  Runs of register values (bands) find candidates, a joint likelihood
over the registers and the known set sizes drops the hopeless ones, and the
rest are confirmed on their full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from burstline.llm.components import relabel
from burstline.llm.words import Scan, as_long, join_hashes, mix, text_slices
from burstline.sources.scratch import stored


@dataclass(frozen=True)
class SketchConfig:
    """Shingle length in words, least similarity in percent, and the sketch's shape.

    With 16 bands of 4 registers a pair at similarity 0.8 is missed once in
    4,000 times, at 0.85 once in 130,000.  ``base`` spaces the registers'
    exponents, ``rate`` and ``levels`` place and end their range.  ``slack`` is
    how far (in similarity) below the least one an estimate may lie before the pair
    is dropped unconfirmed: six standard errors.  ``small``: most members of a
    band that are all compared with each other at once.  ``rare``: a shingle of so many
    candidates at most leads to them directly.
    """

    words: int = 5
    percent: int = 80
    bands: int = 16
    rows: int = 4
    base: float = 1.001
    rate: float = 20.0
    levels: int = 65534
    slack: float = 0.3
    small: int = 8
    rare: int = 16

    @property
    def registers(self) -> int:
        return self.bands * self.rows


_SKETCH = "doc_id long, n_shingles long, set_key long, bands array<long>, registers binary"


def registers(shingles: np.ndarray, cfg: SketchConfig) -> np.ndarray:
    """Register values of a non-empty set of 64-bit shingle hashes; repeats don't matter."""
    rng = np.random.default_rng(7)
    flip = rng.integers(0, 2**63, cfg.registers, dtype=np.uint64)
    odd = rng.integers(0, 2**63, cfg.registers, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    low = np.full(cfg.registers, np.iinfo(np.uint64).max)
    for at in range(0, len(shingles), 512):
        low = np.minimum(low, ((shingles[None, at : at + 512] ^ flip[:, None]) * odd[:, None]).min(1))
    # The exponential value falls with the uniform one's complement, so the smallest hash gives the smallest value.
    smallest = -np.log1p(-(low.astype(np.float64) + 0.5) / 2.0**64) / cfg.rate
    return np.clip(np.floor(1 - np.log(smallest) / np.log(cfg.base)), 0, cfg.levels + 1).astype(np.uint16)


def merge(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Registers of the union of two sets."""
    return np.maximum(a, b)


def estimate(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray, cfg: SketchConfig) -> np.ndarray:
    """Most likely Jaccard similarity of pairs of sets, given registers (a row a pair) and set sizes."""
    above, below = (a > b).sum(1)[:, None], (a < b).sum(1)[:, None]
    same = a.shape[1] - above - below
    u = (n_a / (n_a + n_b))[:, None]
    top = np.minimum(n_a, n_b) / np.maximum(n_a, n_b)
    j = np.linspace(0, 1, 101)[None, :] * top[:, None]
    part = lambda x: -np.log1p(-np.clip(x, 0, 1) * (cfg.base - 1) / cfg.base) / np.log(cfg.base)
    p, q = part(u - (1 - u) * j), part(1 - u - u * j)
    tiny = 1e-12
    fit = above * np.log(p + tiny) + below * np.log(q + tiny) + same * np.log(np.maximum(1 - p - q, 0) + tiny)
    return j[np.arange(len(j)), fit.argmax(1)]


def sketches(docs: DataFrame, cfg: SketchConfig) -> DataFrame:
    """One sketch per document; null, empty and blank texts have no shingle and no bands."""

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in parts:
            ids = pdf["doc_id"].to_numpy()
            for at, texts in text_slices(pdf["text"].tolist()):
                rows = []
                for i, shingles in enumerate(Scan(texts).shingles(cfg.words), at):
                    s = np.unique(shingles)
                    if not len(s):
                        rows.append((ids[i], 0, 0, [], b""))
                        continue
                    reg = registers(s, cfg)
                    keys = join_hashes(reg.astype(np.uint64), cfg.rows)[:: cfg.rows]
                    keys = mix(keys + np.arange(cfg.bands, dtype=np.uint64))
                    whole = mix(s).sum(dtype=np.uint64) ^ mix(np.array([len(s)], np.uint64))[0]
                    rows.append((ids[i], len(s), whole.astype(np.int64), as_long(keys), reg.tobytes()))
                yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "set_key", "bands", "registers"])

    return docs.select("doc_id", "text").mapInPandas(run, _SKETCH)


def shingle_sets(docs: DataFrame, cfg: SketchConfig) -> DataFrame:
    """(doc_id, shingles): the full set of shingle hashes of each document."""

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in parts:
            for at, texts in text_slices(pdf["text"].tolist()):
                sets = [as_long(np.unique(s)) for s in Scan(texts).shingles(cfg.words)]
                yield pd.DataFrame({"doc_id": pdf["doc_id"].iloc[at : at + len(sets)].to_numpy(), "shingles": sets})

    return docs.select("doc_id", "text").mapInPandas(run, "doc_id long, shingles array<long>")


def _confirmed(pairs: DataFrame, sets: DataFrame, cfg: SketchConfig) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""

    @F.pandas_udf("boolean")
    def likely(ra: pd.Series, rb: pd.Series, na: pd.Series, nb: pd.Series) -> pd.Series:
        if not len(ra):
            return pd.Series([], dtype=bool)
        a, b = (np.frombuffer(b"".join(x), np.uint16).reshape(len(x), -1) for x in (ra, rb))
        return pd.Series(estimate(a, b, na.to_numpy(float), nb.to_numpy(float), cfg) >= cfg.percent / 100 - cfg.slack)

    side = lambda c: sets.select(F.col("rep").alias(c), *(F.col(x).alias(f"{x}_{c}")
                                                         for x in ("n_shingles", "registers", "shingles")))
    both = F.size(F.array_intersect("shingles_a", "shingles_b"))
    return (
        pairs.join(side("a"), "a").join(side("b"), "b")
        .where(F.least("n_shingles_a", "n_shingles_b") * 100 >= F.greatest("n_shingles_a", "n_shingles_b") * cfg.percent)
        .where(likely("registers_a", "registers_b", "n_shingles_a", "n_shingles_b"))
        .where(both * 100 >= (F.col("n_shingles_a") + F.col("n_shingles_b") - both) * cfg.percent)
        .select("a", "b")
    )


def _linkable(members: DataFrame, sets: DataFrame, cfg: SketchConfig) -> tuple[DataFrame, DataFrame]:
    """Members (key, rep, own) to compare within their bands, and pairs (a, b) to compare besides.

    Shingles that few candidates have bound what two sets share.  A member whose
    other shingles are too few for a link can only be linked with a set that has
    some of its rare ones, so in large bands those sets are looked up by rare
    shingle and the member is left out of the band.  ``own`` is the share of a
    set's shingles that no other candidate has; they can't be shared at all.
    """
    shingles = sets.select("rep", F.explode("shingles").alias("s"))
    few = stored(shingles.groupBy("s").agg(F.count("*").alias("n"), F.min("rep").alias("rep")).where(F.col("n") <= cfg.rare), "rare-shingles")
    own = few.where("n = 1").groupBy("rep").agg(F.count("*").alias("own"))
    shared = stored(shingles.join(few.where("n > 1").select("s"), "s"), "shared-shingles")
    rare = shared.groupBy("rep").agg(F.count("*").alias("rare"))
    sizes = sets.select("rep", "n_shingles").join(own, "rep", "left").join(rare, "rep", "left").fillna(0, ["own", "rare"])
    sizes = stored(sizes.withColumn("common", F.col("n_shingles") - F.col("own") - F.col("rare")), "sizes")
    sized = members.join(sizes, "rep")
    bands = sized.groupBy("key").agg(F.min("n_shingles").alias("least"), F.count("*").alias("size"))
    enough = lambda most, other: most * (100 + cfg.percent) >= cfg.percent * (F.col("n_shingles") + other)
    sized = stored(
        sized.join(bands, "key").where(enough(F.col("n_shingles") - F.col("own"), F.col("least")))
        .select("key", "rep", (F.col("own") / F.col("n_shingles")).alias("own"),
                ((F.col("size") <= cfg.small) | enough(F.col("common"), F.col("least"))).alias("within"),
                (F.col("size") > cfg.small).alias("large")), "linkable")
    apart = sized.where("not within").select("rep").distinct().join(sizes, "rep")
    others = shared.join(sized.where("large").select("rep").distinct(), "rep")
    found = (
        shared.join(apart, "rep").select("s", "rep", "n_shingles", "common")
        .join(others.select("s", F.col("rep").alias("other")), "s").where("rep <> other")
        .groupBy("rep", "other", "n_shingles", "common").agg(F.count("*").alias("both"))
        .join(sizes.select(F.col("rep").alias("other"), F.col("n_shingles").alias("n_other")), "other")
        .where(enough(F.col("common") + F.col("both"), F.col("n_other")))
    )
    pairs = found.select(F.least("rep", "other").alias("a"), F.greatest("rep", "other").alias("b")).distinct()
    return sized.where("within").select("key", "rep", "own"), pairs


def _link(members: DataFrame, besides: DataFrame, sets: DataFrame, cfg: SketchConfig) -> DataFrame:
    """Labels (rep, component) of all ``sets``, from the members (key, rep, own) of shared bands and the pairs ``besides``.

    A band with few untested pairs a member has them all compared.  In others pivots are compared with the members
    that are not yet in their component; both limits grow fourfold with each pass.  The first are those with the fewest shingles of
    their own, the likeliest origins of the others, so a large group of copies costs a
    few comparisons per member.  It ends when no band holds an untested pair
    of different components, thus no link between two components is missed.
    """
    labels = stored(sets.select("rep", F.col("rep").alias("component")), "labels")
    pivots = 1
    while True:
        now = members.join(labels, "rep")
        groups = now.groupBy("key", "component").count().groupBy("key")
        open_keys = groups.agg(F.count("*").alias("parts"), F.sum("count").alias("n"),
                               F.sum(F.col("count") * F.col("count")).alias("within")).where("parts > 1")
        whole = F.col("n") * F.col("n") - F.col("within") <= F.col("n") * cfg.small * pivots
        open_keys = stored(open_keys.select("key", whole.alias("whole")), "open")
        total, unfinished = open_keys.agg(F.count("*"), F.count_if(~F.col("whole"))).first()
        if not total and pivots > 1:
            return labels
        now = stored(now.join(open_keys, "key"), "members")
        order = Window.partitionBy("key").orderBy("own", "rep")
        chosen = now.withColumn("r", F.row_number().over(order)).where(F.col("whole") | (F.col("r") <= pivots))
        chosen = chosen.select("key", F.col("rep").alias("p"), F.col("component").alias("of"))
        pairs = now.join(chosen, "key").where("component <> of").select(F.least("rep", "p").alias("a"), F.greatest("rep", "p").alias("b"))
        pairs = (pairs.union(besides) if pivots == 1 else pairs).distinct()
        labels = relabel(labels, stored(_confirmed(pairs, sets, cfg), "confirmed"))
        if not unfinished:
            return labels
        members = now.where("not whole").select("key", "rep", "own").join(
            chosen.select("key", F.col("p").alias("rep")), ["key", "rep"], "left_anti")
        members = stored(members, "members")
        pivots *= 4


def near_duplicates(docs: DataFrame, cfg: SketchConfig = SketchConfig()) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``docs`` (doc_id, text).

    component_id is the smallest doc_id that links lead to; the document with
    that id is kept.  Documents without a word are linked with nothing and
    kept.  A doc_id that occurs twice counts as two copies.  Further columns are ignored.
    """
    own = stored(sketches(docs, cfg), "sketches")
    some = own.where("n_shingles > 0")
    # Equal sets are one class, named after its smallest document; only classes are compared.
    classes = stored(
        some.groupBy("set_key", "n_shingles")
        .agg(F.min("doc_id").alias("rep"), F.min_by(F.struct("bands", "registers"), "doc_id").alias("x"))
        .select("set_key", "n_shingles", "rep", "x.*"), "classes")
    entries = classes.select("rep", F.explode("bands").alias("key"))
    shared = entries.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    members = stored(entries.join(shared, "key").select("key", "rep"), "members")
    wanted = stored(members.select(F.col("rep").alias("doc_id")).distinct(), "wanted")
    sets = shingle_sets(docs.select("doc_id", "text").join(wanted, "doc_id", "left_semi"), cfg).dropDuplicates(["doc_id"])
    sets = stored(sets.withColumnRenamed("doc_id", "rep").join(classes.select("rep", "n_shingles", "registers"), "rep"), "sets")
    labels = _link(*_linkable(members, sets, cfg), sets, cfg)
    named = classes.select("set_key", "n_shingles", "rep").join(labels, "rep", "left").select(
        "set_key", "n_shingles", F.coalesce("component", "rep").alias("component_id"))
    return (
        own.select("doc_id", "n_shingles", "set_key").join(named, ["set_key", "n_shingles"], "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )


def without_near_duplicates(docs: DataFrame, cfg: SketchConfig = SketchConfig()) -> DataFrame:
    """One document of each group of near-duplicates, and one row of each doc_id."""
    kept = near_duplicates(docs, cfg).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(*docs.columns)


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of ``documents`` that share 85% of their three-word shingles."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), SketchConfig(words=3, percent=85))
