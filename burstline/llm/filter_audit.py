"""What each quality filter removes, alone and after the others, in every order.

One pass of a byte transducer over the UTF-8 text counts words, capitals, code points and
symbols and marks where words begin and end.  A word's span then goes into a hash table,
where a match is verified on its bytes, so the number of distinct words is exact.

A document's verdicts are one bit a filter.  Every order of the filters follows from the
number of documents with each combination of bits, so the texts are read once.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from burstline.llm.words import SPACE, mix, slices
from burstline.sources.scratch import stored

# The filters by the letter of their bit.  Each is true for documents that it removes; ``copy`` is true
# if a document with a smaller doc_id has the same text.
FILTERS = {
    "A": "words < 50",
    "B": "100 * distinct_words < 65 * words",
    "C": "100 * capitals > 5 * code_points",
    "D": "symbols > 0",
    "E": "copy",
}
SYMBOLS = b"#$%&*|"

# Outputs of the transducer; its two states are 0, between words, and 1, inside one.
BEGINS, ENDS, CAPITAL, CODE_POINT, SYMBOL = (np.uint8(1 << i) for i in range(5))
COUNTS = ("words", "distinct_words", "capitals", "code_points", "symbols")


def _transitions() -> tuple[np.ndarray, np.ndarray]:
    """The state after each byte, which does not depend on the one before, and the output by state and byte."""
    byte = np.arange(256)
    state = (~SPACE).astype(np.uint8)
    out = np.zeros((2, 256), np.uint8)
    out[0, state == 1] |= BEGINS
    out[1, state == 0] |= ENDS
    out[:, (byte >= ord("A")) & (byte <= ord("Z"))] |= CAPITAL
    out[:, byte & 0xC0 != 0x80] |= CODE_POINT
    out[:, list(SYMBOLS)] |= SYMBOL
    return state, out


NEXT, OUTPUT = _transitions()
_MASK = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def transduce(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run the transducer over texts that lie one after another, the i-th from offsets[i] to offsets[i + 1].

    Returns the capitals, code points and symbols of each text, a row a text, and the first byte and end of each word.
    """
    after = NEXT[data]
    before = np.zeros(len(data), np.uint8)
    before[1:] = after[:-1]
    filled = offsets[:-1][offsets[1:] > offsets[:-1]]
    before[filled] = 0
    out = OUTPUT.reshape(-1)[before.astype(np.uint16) << 8 | data]
    counts = np.zeros((len(offsets) - 1, 3), np.int64)
    for i, kind in enumerate((CAPITAL, CODE_POINT, SYMBOL)):
        total = np.zeros(len(data) + 1, np.int64)
        np.cumsum(out & kind != 0, out=total[1:])
        counts[:, i] = np.diff(total[offsets])
    stops = np.append(filled[1:], offsets[-1])[: len(filled)]
    ends = np.concatenate([np.flatnonzero(out & ENDS), stops[after[stops - 1] == 1]])
    return counts, np.flatnonzero(out & BEGINS), np.sort(ends, kind="stable")


def distinct_words(data: np.ndarray, text: np.ndarray, start: np.ndarray, end: np.ndarray, texts: int) -> np.ndarray:
    """Number of different words of each text, from the spans of all words and their texts' numbers.

    All spans enter an open-addressing table at once; those that meet another word move on to the next slot.
    """
    if not len(start):
        return np.zeros(texts, np.int64)
    size = end - start
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray(len(data) + 1, np.uint64, padded, strides=(1,))  # the eight bytes from each place on
    head = eight[start] & _MASK[np.minimum(size, 8)]
    tail = np.where(size > 8, eight[np.maximum(end - 8, 0)], 0)
    key = mix(head ^ mix(tail + size.astype(np.uint64))) + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    last = (1 << int(2 * len(start)).bit_length()) - 1
    slot = (mix(key) & np.uint64(last)).astype(np.int64)
    table = np.full(last + 1, -1, np.int64)
    moving = np.arange(len(start))
    while len(moving):
        at = slot[moving]
        free = table[at] < 0
        table[at[free]] = moving[free]
        owner = table[at]
        same = (text[owner] == text[moving]) & (size[owner] == size[moving]) & (head[owner] == head[moving]) & (tail[owner] == tail[moving])
        long = np.flatnonzero(same & (size[moving] > 16) & (owner != moving))
        place = 8
        while len(long):  # head and tail hold words of up to 16 bytes whole; of others, compare what lies between
            differ = eight[start[owner[long]] + place] != eight[start[moving[long]] + place]
            same[long[differ]] = False
            place += 8
            long = long[~differ & (size[moving[long]] > place + 8)]
        moving = moving[~same]
        slot[moving] = (slot[moving] + 1) & last
    return np.bincount(text[table[table >= 0]], minlength=texts)


def measures(docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` but ``text``, and the text's ``COUNTS``; a null text counts as empty."""
    others = [f for f in docs.schema if f.name != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("text").cast(pa.large_string()).fill_null("")
            offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
            data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
            found = np.zeros((len(column), len(COUNTS)), np.int64)
            for a, b in slices(np.diff(offsets), 1 << 22):
                part, places = data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]
                found[a:b, 2:], start, end = transduce(part, places)
                text = np.searchsorted(places, start, "right") - 1
                found[a:b, 0] = np.bincount(text, minlength=b - a)
                found[a:b, 1] = distinct_words(part, text, start, end, b - a)
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in others), *map(pa.array, found.T)],
                                             names=[*(f.name for f in others), *COUNTS])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in others), *(f"{c} long" for c in COUNTS)])
    return docs.mapInArrow(run, schema)


def verdicts(docs: DataFrame, labels: DataFrame, part: str = "source") -> DataFrame:
    """(part, fails, documents, good, toxic): how many documents fail which filters, as bits of ``FILTERS``."""
    texts = docs.select("doc_id", F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    own = stored(measures(texts.withColumn("digest", F.unhex(F.sha2("text", 256)))), "measures")
    first = own.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("copy", F.lit(False))
    marks = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("long")).alias("good"), F.max((F.col("toxic") == 1).cast("long")).alias("toxic"))
    known = own.join(first, ["digest", "doc_id"], "left").fillna(True, ["copy"]).join(marks, "doc_id", "left")
    fails = sum((F.expr(rule).cast("int") * (1 << i) for i, rule in enumerate(FILTERS.values())), F.lit(0))
    return known.groupBy("part", fails.alias("fails")).agg(
        F.count("*").alias("documents"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic"))


def filter_steps(counts: DataFrame) -> DataFrame:
    """What each filter does at each step of every order, from the counts of ``verdicts``."""
    bits = {letter: 1 << i for i, letter in enumerate(FILTERS)}
    orders = [(order, i + 1, sum(bits[x] for x in order[:i]), bits[order[i]]) for order in map("".join, permutations(FILTERS)) for i in range(len(order))]
    # A step depends only on its filter and the set of earlier ones; ``times`` orders have the same.
    steps = [F.struct(*(F.lit(v).alias(k) for k, v in zip(("earlier", "bit", "times"), (*key, n), strict=True)))
             for key, n in Counter(o[2:] for o in orders).items()]
    orders = F.broadcast(counts.sparkSession.createDataFrame(orders, "filter_order string, step int, earlier int, bit int"))
    failed, gone = F.col("fails").bitwiseAND(F.col("bit")) != 0, F.col("fails").bitwiseAND(F.col("earlier")) != 0

    def total(of: str, when: Column) -> Column:
        return F.sum(F.when(when, F.col(of)).otherwise(0))

    effects = counts.select("*", F.inline(F.array(*steps))).groupBy("part", "earlier", "bit", "times").agg(
        total("documents", ~failed & ~gone).alias("kept"),
        total("documents", failed & ~gone).alias("removed"),
        total("documents", failed & gone).alias("redundant"),
        total("documents", F.col("fails") == F.col("bit")).alias("unique_fails"),
        total("good", failed & ~gone).alias("good_lost"),
        total("toxic", failed & ~gone).alias("toxic_lost"))
    shares = effects.groupBy("part", "bit").agg(F.sum(F.col("removed") * F.col("times")).alias("shapley"))
    return effects.join(shares, ["part", "bit"]).join(orders, ["earlier", "bit"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def audit(docs: DataFrame, labels: DataFrame, part: str = "source") -> DataFrame:
    """One row per part, order of the filters and step, with the documents kept, removed and lost there.

    ``docs`` has doc_id, text and the column ``part``; ``labels`` has doc_id, quality and toxic (1: yes).  A filter's
    ``shapley`` is what it removes over all orders.  Null texts count as empty, a null part as the empty string.  Rows
    that repeat a doc_id are counted each and are no copies of one another.  Without documents there is no row.
    """
    return filter_steps(verdicts(docs, labels, part))


def source_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The filters' interaction on ``documents``, by source, with losses among the documents of ``labels``."""
    read = lambda t: spark.read.parquet(f"{data_dir}/{t}.parquet")
    return audit(read("documents"), read("labels"))
