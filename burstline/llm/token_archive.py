"""Token ids of a corpus in compressed, seekable segments.

A segment holds neighbouring documents.  Its ids are coded by a range asymmetric
numeral system with one static frequency table per segment, in blocks that
decode independently of each other.  Within a block many coder states take
turns, so numpy advances all of them at once.  A block's checkpoint gives its first
token, its place and its checksum.

Segment layout, little-endian: magic, numbers of documents, tokens, symbols and
blocks; doc ids; tokens per document; symbols; frequencies; checkpoints; blocks.
Segments are rows of a Parquet table, so any filesystem and Spark's own commit
of finished tasks serve them.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import cache
from itertools import batched, pairwise

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from burstline.sources.scratch import stored

MAGIC = b"IDSEG001"
BITS, LANES, BLOCK = 20, 1024, 1 << 18
LOW = np.uint64(1 << 31)
HEAD = np.dtype([("docs", "<u4"), ("tokens", "<u8"), ("symbols", "<u4"), ("blocks", "<u4")])
CHECKPOINT = np.dtype([("token", "<u8"), ("at", "<u8"), ("size", "<u4"), ("crc", "<u4")])
REMEMBERED = 800_000
# The tokenizer drops white space and splits letters from punctuation, so a run of Latin letters,
# or what else stands between white space, has the same ids in any text.  The capital I with a dot is left out, as its
# small form is two characters.
LATIN = "[A-Za-zÀ-ÖØ-öø-įı-ɏ]"
WORD = re.compile(f"{LATIN}+")
PIECE = re.compile(rf"{LATIN}++(?![^\x00-\x7f])|[^\x20\x09-\x0D]+")


def frequencies(counts: np.ndarray) -> np.ndarray:
    """Positive shares of 2**BITS in proportion to the counts."""
    total = 1 << BITS
    freq = np.maximum(1, counts * total // counts.sum()).astype(np.int64)
    order = np.argsort(-freq, kind="stable")
    while (gap := total - int(freq.sum())) != 0:
        if gap > 0:
            freq[order[0]] += gap
        else:  # take from the largest, in halves, what the smallest got too much
            take = np.minimum(freq[order] // 2, np.maximum(0, -gap - np.cumsum(freq[order] // 2) + freq[order] // 2))
            freq[order] -= take
    return freq


def encode_block(ranks: np.ndarray, freq: np.ndarray, start: np.ndarray) -> bytes:
    """Final states, then 32-bit words in the order in which decoding needs them."""
    steps = -(-len(ranks) // LANES)
    lanes = np.zeros(steps * LANES, np.int64)
    lanes[: len(ranks)] = ranks
    state, words, shift = np.full(LANES, LOW), [], np.uint64(BITS)
    f_all, s_all = freq[lanes].reshape(steps, LANES), start[lanes].reshape(steps, LANES)
    for f, s in zip(f_all[::-1], s_all[::-1], strict=True):
        full = state >= f << np.uint64(63 - BITS)
        words.append(state[full].astype("<u4"))
        state[full] >>= np.uint64(32)
        whole = state // f
        state = (whole << shift) + (state - whole * f) + s
    return state.astype("<u8").tobytes() + b"".join(w.tobytes() for w in reversed(words))


def decode_block(data: bytes, n: int, freq: np.ndarray, start: np.ndarray, owner: np.ndarray) -> np.ndarray:
    state = np.frombuffer(data, "<u8", LANES).copy()
    words, at = np.frombuffer(data, "<u4", offset=8 * LANES).astype(np.uint64), 0
    out = np.empty((-(-n // LANES), LANES), owner.dtype)
    mask, shift = np.uint64((1 << BITS) - 1), np.uint64(BITS)
    for row in out:
        slot = state & mask
        rank = owner[slot]
        row[:] = rank
        state = freq[rank] * (state >> shift) + slot - start[rank]
        low = np.flatnonzero(state < LOW)
        state[low] = (state[low] << np.uint64(32)) | words[at : at + len(low)]
        at += len(low)
    return out.reshape(-1)[:n]


def _table(freq: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return freq.astype(np.uint64), (np.cumsum(freq) - freq).astype(np.uint64)


def encode_segment(doc_ids: list[int], ids: list[bytes]) -> bytes:
    """A segment of documents, given each one's ids as little-endian 32-bit integers."""
    tokens = np.frombuffer(b"".join(ids), "<u4")
    counts = np.bincount(tokens)
    symbols = np.flatnonzero(counts)
    freq = frequencies(counts[symbols]) if len(symbols) else np.zeros(0, np.int64)
    rank = np.zeros(len(counts), np.int64)
    rank[symbols] = np.arange(len(symbols))
    f, s = _table(freq)
    blocks = [encode_block(rank[tokens[at : at + BLOCK]], f, s) for at in range(0, len(tokens), BLOCK)]
    points = np.zeros(len(blocks), CHECKPOINT)
    points["token"] = np.arange(len(blocks)) * BLOCK
    points["size"] = [len(b) for b in blocks]
    points["at"] = np.cumsum(points["size"]) - points["size"]
    points["crc"] = [zlib.crc32(b) for b in blocks]
    head = np.array([(len(doc_ids), len(tokens), len(symbols), len(blocks))], HEAD)
    parts = [head, np.array(doc_ids, "<i8"), np.array([len(x) // 4 for x in ids], "<u4"), symbols.astype("<u4"), freq.astype("<u4"), points]
    return MAGIC + b"".join(p.tobytes() for p in parts) + b"".join(blocks)


class Segment:
    """Reader of one segment; ``block`` decodes any block on its own."""

    def __init__(self, data: bytes):
        if data[:8] != MAGIC:
            raise ValueError("not a token segment")
        self.data, self.at = data, 8
        head = self._take(HEAD, 1)[0]
        self.tokens = int(head["tokens"])
        self.doc_ids, self.sizes = self._take("<i8", head["docs"]), self._take("<u4", head["docs"])
        self.symbols, freq = self._take("<u4", head["symbols"]), self._take("<u4", head["symbols"])
        self.points = self._take(CHECKPOINT, head["blocks"])
        self.freq, self.start = _table(freq.astype(np.int64))
        self.owner = np.repeat(np.arange(len(freq), dtype=np.int32), freq)

    def _take(self, kind, n) -> np.ndarray:
        x = np.frombuffer(self.data, kind, int(n), self.at)
        self.at += x.nbytes
        return x

    def block(self, k: int) -> np.ndarray:
        p = self.points[k]
        at = self.at + int(p["at"])
        data = self.data[at : at + int(p["size"])]
        if zlib.crc32(data) != p["crc"]:
            raise ValueError(f"block {k} is damaged")
        n = min(BLOCK, self.tokens - int(p["token"]))
        return self.symbols[decode_block(data, n, self.freq, self.start, self.owner)]

    def documents(self) -> Iterator[tuple[int, np.ndarray]]:
        ids = np.concatenate([self.block(k) for k in range(len(self.points))]) if len(self.points) else np.zeros(0, "<u4")
        ends = np.cumsum(self.sizes, dtype=np.int64)
        for i, a, b in zip(self.doc_ids.tolist(), (ends - self.sizes).tolist(), ends.tolist(), strict=True):
            yield i, ids[a:b]


class PieceIds:
    """Ids of texts by the tokenizers library, which sees each distinct piece once while it is remembered."""

    def __init__(self, model: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(model)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known: dict[str, bytes] = {}
        vocabulary, suffix = self.tokenizer.get_vocab(), self.tokenizer.model.end_of_word_suffix
        self.last = np.zeros(max(vocabulary.values()) + 1, bool)  # ids that end a word
        self.last[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True

    def encode(self, texts: list[str | None], end: bytes) -> list[bytes]:
        """Each text's ids as bytes, with ``end`` after them; a null text is empty."""
        # ASCII capitals are folded as the tokenizer does, unless a special string, whose case counts, may be there.
        texts = ["" if t is None else t if "<|" in t else t.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass") for t in texts]
        pieces = [PIECE.findall(t) for t in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        known = self.known
        new = set().union(*pieces).difference(known)
        words = list(filter(WORD.fullmatch, new))
        others = list(new.difference(words))
        for piece, found in zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False), strict=True):
            known[piece] = np.array(found.ids, "<u4").tobytes()
        # Words take less time together; each stays a word of its own between spaces.
        lines = list(batched(words, 500))
        for line, found in zip(lines, self.tokenizer.encode_batch_fast(list(map(" ".join, lines)), add_special_tokens=False), strict=True):
            ids = np.array(found.ids, "<u4")
            ends = [0, *(4 * np.flatnonzero(self.last[ids]) + 4).tolist()]
            data = ids.tobytes()
            known.update(zip(line, (data[a:b] for a, b in pairwise(ends)), strict=True))
        return [b"".join(map(known.__getitem__, p)) + end for p in pieces]


@cache
def _piece_ids(model: str) -> PieceIds:
    """One encoder for all tasks of a worker, which keeps the pieces it knows."""
    return PieceIds(model)


def write_archive(docs: DataFrame, model: str, end_id: int = 1, segment_tokens: int = 1 << 22) -> DataFrame:
    """Encode ``docs`` in ascending doc_id order; the written segments (part, seq, n_tokens, data), in (part, seq) order.

    ``model`` is a tokenizer as JSON text.  ``end_id`` follows each document.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    end = np.array([end_id], "<u4").tobytes()

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, part = _piece_ids(shared.value), TaskContext.get().partitionId()
        names: list[int] = []
        ids: list[bytes] = []
        size = seq = 0

        def segment() -> pd.DataFrame:
            return pd.DataFrame({"part": [part], "seq": [seq], "n_tokens": [size // 4], "data": [encode_segment(names, ids)]})

        for pdf in parts:
            for at in range(0, len(pdf), 200):
                names += pdf["doc_id"].iloc[at : at + 200].tolist()
                ids += (new := encoder.encode(pdf["text"].iloc[at : at + 200].tolist(), end))
                size += sum(map(len, new))
                if size >= 4 * segment_tokens:
                    yield segment()
                    names, ids, size, seq = [], [], 0, seq + 1
        if names:
            yield segment()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return stored(ordered.mapInPandas(run, "part int, seq int, n_tokens long, data binary"), "token-archive")


def read_archive(segments: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) from written segments; start counts the ids before the document."""
    spark = segments.sparkSession
    # One number for each written part comes to the driver.
    totals = segments.groupBy("part").agg(F.sum("n_tokens").alias("n")).orderBy("part").collect()
    before = np.cumsum([0, *(r.n for r in totals)]).tolist()
    offsets = spark.createDataFrame([(r.part, b) for r, b in zip(totals, before)], "part int, base long")
    order = Window.partitionBy("part").orderBy("seq")
    places = (segments.select("part", "seq", (F.sum("n_tokens").over(order) - F.col("n_tokens")).alias("inner"))
              .join(offsets, "part").select("part", "seq", (F.col("base") + F.col("inner")).alias("first")))

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in parts:
            for part, seq, data in zip(pdf["part"], pdf["seq"], pdf["data"], strict=True):
                rows = [(part, seq, i, len(ids), zlib.crc32(ids.astype("<u4").tobytes())) for i, ids in Segment(data).documents()]
                out = pd.DataFrame(rows, columns=["part", "seq", "doc_id", "n_tokens", "ids_crc32"])
                out["inside"] = out["n_tokens"].cumsum() - out["n_tokens"]
                yield out

    read = segments.select("part", "seq", "data").mapInPandas(
        run, "part int, seq int, doc_id long, n_tokens long, ids_crc32 long, inside long")
    return read.join(places, ["part", "seq"]).select("doc_id", (F.col("first") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32")


def document_archive(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the ids of ``documents`` under the 49k lower-case vocabulary and list what the archive gives back."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        model = f.read()
    return read_archive(write_archive(spark.read.parquet(f"{data_dir}/documents.parquet"), model))
