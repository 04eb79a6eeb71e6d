"""Byte-level BPE with a word lexicon in a minimal acyclic transducer.

The corpus's most frequent words and their ids are compiled into one automaton whose
equal endings are shared.  Tasks map its file into memory.  A walk over a
word's bytes adds up the numbers on its way to the word's place in the id list;
words that it lacks are merged by the vocabulary's rules.
"""

from __future__ import annotations

import json
import mmap
import os
import re
import uuid
from array import array
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from functools import cache
from hashlib import sha256
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burstline.config import checkpoint_root
from burstline.sources.scratch import stored

# How byte-level BPE cuts a text into pieces.
PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# No piece runs from a letter or sign on into white space, so words with the white space before them can be encoded one by one.
_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
WORD = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")
REMEMBERED = 500_000


def byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in the vocabulary: itself, or the next one from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(rest)}


class Merges:
    """A tokenizer file's vocabulary and merge order."""

    def __init__(self, model: str):
        spec = json.loads(model)
        self.letters = byte_letters()
        self.vocab: dict[str, int] = spec["model"]["vocab"]
        pairs = (m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"])
        self.order = {(a, b): i for i, (a, b) in enumerate(pairs)}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        back = {c: b for b, c in self.letters.items()}
        known = {i: bytes(back[c] for c in t) for t, i in self.vocab.items() if all(c in back for c in t)}
        known |= {i: t.encode() for t, i in self.special.items()}
        parts = [known.get(i, b"") for i in range(max(known) + 1)]
        self.sizes = np.array([len(p) for p in parts])
        self.places, self.bytes = np.cumsum(self.sizes) - self.sizes, np.frombuffer(b"".join(parts), np.uint8)

    def merge(self, piece: str) -> list[int]:
        """Join the neighbours that rank first, leftmost first, until no rule applies."""
        parts = [self.letters[b] for b in piece.encode("utf-8", "surrogatepass")]
        rank, last = self.order.get, len(parts)
        before, after = list(range(-1, last - 1)), list(range(1, last + 1))
        heap = [(r, i) for i, pair in enumerate(zip(parts, parts[1:])) if (r := rank(pair)) is not None]
        heapify(heap)
        while heap:
            r, i = heappop(heap)
            j = after[i]
            if j == last or rank((parts[i], parts[j])) != r:  # one of the two has been joined since
                continue
            parts[i] += parts[j]
            parts[j] = ""
            k = after[i] = after[j]
            if k < last:
                before[k] = i
                if (r := rank((parts[i], parts[k]))) is not None:
                    heappush(heap, (r, i))
            if (h := before[i]) >= 0 and (r := rank((parts[h], parts[i]))) is not None:
                heappush(heap, (r, h))
        return [self.vocab[p] for p in parts if p]

    def ids(self, word: str) -> list[int]:
        """Ids of a word and the white space before it."""
        return [i for piece in PIECE.findall(word) for i in self.merge(piece)]

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that the ids stand for."""
        sizes = self.sizes[ids]
        shift = self.places[ids] - (np.cumsum(sizes) - sizes)
        return self.bytes[np.repeat(shift, sizes) + np.arange(sizes.sum())].tobytes()


def compile_lexicon(words: dict[bytes, list[int]]) -> bytes:
    """The minimal automaton of the words as one block of arrays.

    Words are added in order; what lies beyond the common start with the next
    word is final, and is replaced by an equal part if there is one.
    """
    register: dict[tuple, int] = {}
    states: list[tuple[bool, tuple[tuple[int, int], ...]]] = []

    def frozen(node: list) -> int:
        key = (node[0], tuple(node[1]))
        if key not in register:
            register[key] = len(states)
            states.append(key)
        return register[key]

    path: list[list] = [[False, []]]
    ordered, before = sorted(words), b""
    for word in [*ordered, b""]:
        common = len(os.path.commonprefix([word, before]))
        while len(path) > common + 1:
            done = frozen(path.pop())
            path[-1][1].append((before[len(path) - 1], done))
        path += [[False, []] for _ in word[common:]]
        if word:
            path[-1][0] = True
        before = word
    root = frozen(path[0])
    size = [0] * len(states)  # words from each state on; states follow those that they lead to
    first, labels, targets, skips = [0], [], [], []
    for s, (end, edges) in enumerate(states):
        n = int(end)
        for label, to in edges:
            labels.append(label)
            targets.append(to)
            skips.append(n)
            n += size[to]
        size[s] = n
        first.append(len(labels))
    ids = [words[w] for w in ordered]
    arrays = [np.array(x, np.uint32) for x in (
        first, labels, targets, skips, [end for end, _ in states], np.cumsum([0, *map(len, ids)]), [i for x in ids for i in x])]
    return np.array([root, *map(len, arrays)], np.uint32).tobytes() + b"".join(a.tobytes() for a in arrays)


class Lexicon:
    """A compiled lexicon, read in place."""

    def __init__(self, data):
        view = memoryview(data).cast("I")
        self.root, *sizes = view[:8]
        parts, at = [], 8
        for n in sizes:
            parts.append(view[at : at + n])
            at += n
        self.first, self.labels, self.targets, self.skips, self.ends, self.places, self.ids = parts

    def find(self, word: bytes) -> bytes | None:
        """The word's ids as little-endian bytes, or None."""
        first, labels, targets, skips = self.first, self.labels, self.targets, self.skips
        state, number = self.root, 0
        for c in word:
            edge, last = first[state], first[state + 1]
            if last - edge > 4:
                edge = bisect_left(labels, c, edge, last)
            while edge < last and labels[edge] < c:
                edge += 1
            if edge == last or labels[edge] != c:
                return None
            number += skips[edge]
            state = targets[edge]
        return self.ids[self.places[number] : self.places[number + 1]].tobytes() if self.ends[state] else None


class Codec(dict):
    """Encoder and decoder; maps a word to its ids as little-endian bytes and remembers it."""

    def __init__(self, model: str, lexicon: Lexicon):
        self.merges, self.lexicon = Merges(model), lexicon
        self.pieces: dict[str, bytes] = {}
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.merges.special)) + ")") if self.merges.special else None

    def __missing__(self, word: str) -> bytes:
        ids = self.lexicon.find(word.encode("utf-8", "surrogatepass"))
        if ids is None:
            ids = b"".join(map(self._piece, PIECE.findall(word)))
        if len(self) > REMEMBERED:
            self.clear()
        self[word] = ids
        return ids

    def _piece(self, piece: str) -> bytes:
        ids = self.pieces.get(piece)
        if ids is None:
            if len(self.pieces) > REMEMBERED:
                self.pieces.clear()
            ids = self.pieces[piece] = array("I", self.merges.merge(piece)).tobytes()
        return ids

    def encode(self, text: str) -> bytes:
        """Ids of a text as bytes; special strings in it become their own ids."""
        if self.specials and self.specials.search(text):
            parts = self.specials.split(text)
            special = self.merges.special
            return b"".join(np.array([special[p]], "<u4").tobytes() if i % 2 else self.encode(p) for i, p in enumerate(parts))
        return b"".join(map(self.__getitem__, WORD.findall(text)))

    def decode(self, ids: bytes) -> str:
        return self.merges.decode(np.frombuffer(ids, "<u4")).decode("utf-8", "replace")


def frequent_words(docs: DataFrame, most: int) -> list[str]:
    """The ``most`` commonest words over all texts, each with a space before it."""

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter = Counter()
        for pdf in parts:
            for text in pdf["text"]:
                counts.update((text or "").split(" "))
                if len(counts) > REMEMBERED:
                    yield pd.DataFrame(counts.items(), columns=["word", "n"])
                    counts = Counter()
        yield pd.DataFrame(counts.items(), columns=["word", "n"])

    counts = docs.select("text").mapInPandas(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    top = counts.where("n > 1 and length(word) < 64 and word rlike '^[^\\\\s]+$'").orderBy(F.desc("n"), "word").limit(most)
    # Written first, so that the driver gets the chosen words only and not those of every partition.
    return [f" {r.word}" for r in stored(top, "frequent-words").orderBy(F.desc("n"), "word").collect()]


def share_lexicon(spark: SparkSession, data: bytes) -> str:
    """Put a compiled lexicon in the shared folder, from where each executor fetches its copy; its file name."""
    name = f"lexicon-{uuid.uuid4().hex}.bin"
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{checkpoint_root(spark)}/burstline/{name}")
    out = path.getFileSystem(spark._jsc.hadoopConfiguration()).create(path)
    try:
        out.write(bytearray(data))
    finally:
        out.close()
    spark.sparkContext.addFile(path.toString())
    return name


@cache
def _codec(model: str, name: str) -> Codec:
    with open(SparkFiles.get(name), "rb") as f:
        return Codec(model, Lexicon(mmap.mmap(f.fileno(), 0, access=mmap.ACCESS_READ)))


def encode(docs: DataFrame, model: str, words: int = 1 << 16) -> DataFrame:
    """(doc_id, n_tokens, ids, decoded) for every row; a null text is empty.

    ``ids`` are little-endian 32-bit integers, ``decoded`` is the text that they give
    back.  ``words`` bounds the lexicon, not what can be encoded.
    """
    return _encoded(docs, model, words, "ids binary, decoded string", lambda ids, text: (ids, text))


def _encoded(docs: DataFrame, model: str, words: int, columns: str, make) -> DataFrame:
    spark = docs.sparkSession
    merges = Merges(model)
    lexicon = compile_lexicon({w.encode(): merges.ids(w) for w in frequent_words(docs, words)})
    name, shared = share_lexicon(spark, lexicon), spark.sparkContext.broadcast(model)

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = _codec(shared.value, name)
        for pdf in parts:
            rows = []
            for i, text in zip(pdf["doc_id"], pdf["text"], strict=True):
                ids = codec.encode(text or "")
                rows.append((i, len(ids) // 4, *make(ids, codec.decode(ids))))
            yield pd.DataFrame(rows)

    return docs.select("doc_id", "text").mapInPandas(run, f"doc_id long, n_tokens long, {columns}")


def round_trip(docs: DataFrame, model: str, words: int = 1 << 16) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256): digests of what ``encode`` gives."""
    digests = lambda ids, text: (sha256(ids).hexdigest(), sha256(text.encode()).hexdigest())
    return _encoded(docs, model, words, "ids_sha256 string, decoded_sha256 string", digests)


def read_model(tokenizer_dir: str | None = None) -> str:
    """The 50k byte-level vocabulary as JSON text."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode ``documents``."""
    return round_trip(spark.read.parquet(f"{data_dir}/documents.parquet"), read_model(tokenizer_dir))
