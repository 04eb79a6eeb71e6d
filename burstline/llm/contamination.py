"""Benchmark items inside training documents, by spaced-seed hashing.

A mask picks some words of a window and ignores the others, so a window still
matches after a change at an ignored place.  Documents and items are
hashed under the same masks and joined; each hit fixes how the item lies over the
document, and the words of that overlap are compared one by one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from burstline.sources.scratch import stored


@dataclass(frozen=True)
class SeedConfig:
    """1 marks a word of a mask that counts.

    An item is leaked where at least ``percent`` of its words stand in a document in
    their places, or of ``run`` words in a row of a longer item.  So many words in place put three into some five
    neighbours, and the masks are all ways to choose these: each such overlap has a hit.
    Items of fewer than ``short`` words must stand there whole.  Words left out or added between parts of an item
    shift its places; parts at most ``shift`` words apart are added up.
    ``broadcast_words``: seeds of up to so many benchmark words go to every executor; more are joined by a shuffle.
    """

    masks: tuple[str, ...] = ("111", "1101", "1011", "11001", "10101", "10011")
    percent: int = 60
    run: int = 50
    short: int = 8
    shift: int = 5
    broadcast_words: int = 2_000_000


def words(text: Column) -> Column:
    """Lower-case words of letters and digits; empty for a null or blank text."""
    plain = F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+", " "))
    return F.when(plain == "", F.array().cast("array<string>")).otherwise(F.split(plain, " "))


def seeds(texts: DataFrame, key: str, masks: tuple[str, ...]) -> DataFrame:
    """(key, at, seed) for each word of column ``text`` and each mask; null where the mask runs over the end.

    The words themselves don't travel with their windows.
    """
    n = F.size("words")
    # Column k of the windows holds their k-th words.
    shifted = F.arrays_zip(*(F.slice("words", F.lit(k + 1), n) for k in range(max(map(len, masks)))), F.sequence(F.lit(0), n - 1))
    rows = texts.select(key, words(F.col("text")).alias("words")).where(n > 0)
    windows = rows.select(key, F.inline(shifted).alias(*(f"w{k}" for k in range(max(map(len, masks)))), "at"))
    hashes = [F.when(F.col(f"w{len(mask) - 1}").isNotNull(), F.xxhash64(F.lit(i), *(f"w{k}" for k, c in enumerate(mask) if c == "1")))
              for i, mask in enumerate(masks)]
    return windows.select(key, "at", F.explode(F.array(*hashes)).alias("seed"))


def _places(docs: DataFrame, benchmark: DataFrame, masks: tuple[str, ...], small: bool) -> DataFrame:
    """(doc_id, item_id, start) for each way an item lies over a document with a hit."""
    known = seeds(benchmark, "item_id", masks).where("seed is not null").select("seed", "item_id", F.col("at").alias("item_at")).distinct()
    hits = seeds(docs, "doc_id", masks).join(F.broadcast(known) if small else known, "seed")
    return hits.select("doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("start")).distinct()


def leaks(docs: DataFrame, benchmark: DataFrame, cfg: SeedConfig = SeedConfig()) -> DataFrame:
    """(doc_id, item_id, start, n_words, n_equal): each place where a document holds a benchmark item or a long part of it.

    start is the document's word at which the item would begin, negative if
    the document begins within the item.  Null texts hold nothing and are held by nothing.
    """
    items = benchmark.select("item_id", words(F.col("text")).alias("item"))
    size = F.size(words(F.col("text")))
    total, *tiny = items.agg(F.sum(F.size("item")), *(F.count_if(F.size("item") == k) for k in (1, 2))).first()
    small = (total or 0) <= cfg.broadcast_words
    places = _places(docs, benchmark.where(size > 2), cfg.masks, small)
    for k, some in enumerate(tiny, 1):
        if some:
            places = places.union(_places(docs, benchmark.where(size == k), ("1" * k,), small))
    texts = docs.select("doc_id", words(F.col("text")).alias("full"))
    start, n = F.col("start"), F.size("item")
    # 1 for each word of the item that stands in its place.
    own = F.transform("item", lambda w, i: F.coalesce((F.get("full", start + i) == w).cast("int"), F.lit(0)))
    laid = stored(places, "hits").join(items, "item_id").join(texts, "doc_id").select("doc_id", "item_id", "start", n.alias("n_words"), own.alias("own"))
    # Of parts that are added up, only words in runs of three count; single ones agree by chance.
    near = lambda i, k: F.when(i + k >= 0, F.coalesce(F.get("own", i + k), F.lit(0))).otherwise(0)
    firm = F.filter(F.sequence(F.lit(0), F.col("n_words") - 1), lambda i: (near(i, 0) == 1) & (
        (near(i, -2) + near(i, -1) == 2) | (near(i, -1) + near(i, 1) == 2) | (near(i, 1) + near(i, 2) == 2)))
    count = lambda x: F.aggregate(x, F.lit(0), lambda a, b: a + b)
    long_run = F.exists(F.sequence(F.lit(1), F.greatest(F.col("n_words") - cfg.run + 1, F.lit(1))),
                        lambda i: count(F.slice("own", i, cfg.run)) * 100 >= cfg.run * cfg.percent)
    laid = laid.select("doc_id", "item_id", "start", "n_words", count("own").alias("n"), firm.alias("firm"),
                       ((F.col("n_words") > cfg.run) & long_run).alias("long"))
    order = Window.partitionBy("doc_id", "item_id").orderBy("start")
    apart = F.coalesce(start - F.lag("start").over(order) > cfg.shift, F.lit(True)).cast("int")
    grouped = laid.withColumn("apart", apart).withColumn("place", F.sum("apart").over(order)).groupBy("doc_id", "item_id", "n_words", "place").agg(
        F.max_by("start", "n").alias("start"), F.greatest(F.max("n"), F.size(F.array_distinct(F.flatten(F.collect_list("firm"))))).alias("n_equal"), F.max("long").alias("long"))
    least = F.when(F.col("n_words") < cfg.short, 100).otherwise(cfg.percent)
    return grouped.where(F.col("long") | (F.col("n_equal") * 100 >= F.col("n_words") * least)).select("doc_id", "item_id", "start", "n_words", "n_equal")


def without_leaks(docs: DataFrame, benchmark: DataFrame, cfg: SeedConfig = SeedConfig()) -> DataFrame:
    """The documents that hold no benchmark item."""
    return docs.join(leaks(docs, benchmark, cfg).select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items of ``benchmark`` inside ``documents``."""
    return leaks(*(spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "benchmark")))
