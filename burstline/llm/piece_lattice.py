"""Log probability of a text as the sum over all its segmentations into subword pieces.

An existing piece vocabulary orders its pieces by use, which gives each a first weight by Zipf's
law.  With these weights every segmentation of the training words is weighed, and the pieces'
expected counts correct the weights.  A forward recursion in log space over the lattice of
pieces then gives a word's marginal probability.  No piece runs over the end of a word, so a
document's probability is the product over its words and one end.

Each distinct word is scored once, then joined back to the documents.  The commonest words, of
which there is a fixed number, are broadcast; all others meet their documents by shuffle.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from burstline.llm.words import text_slices
from burstline.sources.scratch import stored

SPACE = "▁"
END = "</s>"
# The first of 256 characters that stand for bytes; texts can not hold them.
BYTES = 0xDC00
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class LatticeConfig:
    """``prior``: how many observed pieces the vocabulary's own weights count for.  ``common``: words that are broadcast."""

    prior: float = 32_000.0
    common: int = 50_000


def vocabulary_weights(model: bytes) -> dict[str, float]:
    """Zipf weights of a SentencePiece model's pieces by the order of their scores; bytes as characters from ``BYTES`` on.

    Control pieces but the end are left out.  Pieces without a place in the order come last.
    """
    import sentencepiece as spm

    sp = spm.SentencePieceProcessor(model_proto=model)
    size = sp.get_piece_size()
    weights = {END: 1 / size}
    plain = [i for i in range(size) if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i) or sp.is_byte(i))]
    for rank, i in enumerate(sorted(plain, key=lambda i: -sp.get_score(i)), 2):
        weights[sp.id_to_piece(i)] = 1 / rank
    return weights | {chr(BYTES + b): 1 / size for b in range(256)}


class PieceLattice:
    """Segmentations of words into weighted pieces, for many words at once.

    Characters that no piece holds are spelled in bytes.  The pieces form a trie, whose step from a node by a
    character is found by search in a sorted array.
    """

    def __init__(self, weights: dict[str, float]):
        total = sum(weights.values())
        self.end = math.log(weights[END] / total)
        steps: dict[int, int] = {}
        ends = {}
        for number, piece in enumerate(weights):
            if piece != END:
                node = 0
                for c in piece:
                    node = steps.setdefault(node << 21 | ord(c), len(steps) + 1)
                ends[node] = number, math.log(weights[piece] / total)
        self.keys = np.array(sorted(steps))
        self.child = np.array([steps[k] for k in self.keys.tolist()])
        self.piece = np.full(len(steps) + 1, -1)
        self.log = np.zeros(len(steps) + 1)
        for node, (number, log) in ends.items():
            self.piece[node], self.log[node] = number, log
        self.single = {p for p in weights if len(p) == 1}

    def spelled(self, word: str) -> str:
        """The word after a space mark, with a character a byte for what the vocabulary lacks."""
        text = SPACE + word
        if self.single.issuperset(text) and text.isprintable():
            return text
        own = lambda c: c in self.single and not "\ud800" <= c <= "\udfff"
        return "".join(c if own(c) else "".join(chr(BYTES + b) for b in c.encode("utf-8", "surrogatepass")) for c in text)

    def marginals(self, words: list[str], times: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray | None]:
        """Log probability of each word, and if ``times`` tells how often each occurs, the expected uses of every piece.

        A place of the lattice is a border between characters; ``reach`` sums in log space over the ways from the word's beginning
        to it, ``rest`` over those to the word's end.  All words advance together, from place to place.
        """
        texts = [self.spelled(w) for w in words]
        size = np.array([len(t) for t in texts])
        chars = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        word = np.repeat(np.arange(len(texts)), size)
        first = np.cumsum(size) - size
        left = first[word] + size[word] - np.arange(len(chars))  # characters up to the word's end
        at, node, steps = np.arange(len(chars)), np.zeros(len(chars), np.int64), []
        length = 0
        while len(at):
            key = node << 21 | chars[at + length]
            found = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            on = self.keys[found] == key
            at, node, length = at[on], self.child[found[on]], length + 1
            whole = self.piece[node] >= 0
            steps.append((at[whole], node[whole], np.full(whole.sum(), length)))
            on = left[at] > length
            at, node = at[on], node[on]
        at, node, length = map(np.concatenate, zip(*steps, strict=True))
        # Of the pieces with the same beginning and length within their words, each belongs to another word.
        group = (at - first[word[at]]) * (int(length.max(initial=0)) + 1) + length
        order = np.argsort(group, kind="stable")
        at, node, length, group = at[order], node[order], length[order], group[order]
        a, log = at + word[at], self.log[node]
        b = a + length
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(group)]
        runs = [slice(i, j) for i, j in zip(cuts, cuts[1:])]
        begins, ends = first + np.arange(len(texts)), first + size + np.arange(len(texts))
        reach = np.full(len(chars) + len(texts), -np.inf)
        reach[begins] = 0
        for r in runs:
            reach[b[r]] = np.logaddexp(reach[b[r]], reach[a[r]] + log[r])
        if times is None:
            return reach[ends], None
        rest = np.full(len(reach), -np.inf)
        rest[ends] = 0
        for r in reversed(runs):
            rest[a[r]] = np.logaddexp(rest[a[r]], rest[b[r]] + log[r])
        uses = np.exp(reach[a] + log + rest[b] - reach[ends][word[at]]) * times[word[at]]
        return reach[ends], np.bincount(self.piece[node], uses, int(self.piece.max()) + 1)


def words_of(text: Column | str) -> Column:
    """Runs of characters other than space and 0x09 to 0x0D, with A-Z in lower case."""
    return F.regexp_extract_all(F.translate(F.coalesce(text, F.lit("")), CAPITALS, SMALL), F.lit(r"[^\x20\x09-\x0D]+"), 0)


def learned_weights(words: DataFrame, ends: int, weights: dict[str, float], cfg: LatticeConfig) -> dict[str, float]:
    """The vocabulary's weights after ``words`` (word, c) and ``ends`` training documents.

    Only one number a piece comes to the driver, whatever the corpus.
    """
    shared = words.sparkSession.sparkContext.broadcast(weights)

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lattice, uses = PieceLattice(shared.value), np.zeros(len(shared.value))
        for pdf in parts:
            for at, some in text_slices(pdf["word"].tolist()):
                n = lattice.marginals(some, pdf["c"].to_numpy(float)[at : at + len(some)])[1]
                uses[: len(n)] += n
        yield pd.DataFrame({"piece": np.flatnonzero(uses), "n": uses[uses > 0]})

    found = words.where("c > 0").select("word", "c").mapInPandas(run, "piece int, n double").groupBy("piece").agg(F.sum("n").alias("n"))
    uses = dict(found.collect())
    scale = cfg.prior / sum(weights.values())
    return {p: w * scale + (ends if p == END else uses.get(i, 0.0)) for i, (p, w) in enumerate(weights.items())}


def score(docs: DataFrame, training: Column, model: bytes, cfg: LatticeConfig = LatticeConfig()) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score) for every row of ``docs`` (doc_id, text).

    ``training`` tells the rows to learn from.  Tokens are the words and one end.  ``score`` is the log10 probability of the
    text under the piece lattice; ``base_score`` that of a unigram model of whole words with one added to each count.
    A null or empty text has only its end.  Repeated rows are learned from and scored each.
    """
    # A number for each row, written so that it stays, tells rows with the same doc_id apart.
    own = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.coalesce(training, F.lit(False)).alias("training"), words_of("text").alias("words"))
    rows = stored(own.select("row", "doc_id", "training", F.size("words").alias("n"), "words"), "words")
    tokens = rows.select("row", "training", F.explode("words").alias("word"))
    counts = stored(tokens.groupBy("word").agg(F.count_if("training").alias("c")), "word-counts")
    ends = rows.where("training").count()
    total, distinct = counts.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count_if(F.col("c") > 0)).first()
    total, distinct = total + ends, distinct + (ends > 0)
    lattice = docs.sparkSession.sparkContext.broadcast(learned_weights(counts, ends, vocabulary_weights(model), cfg))

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = PieceLattice(lattice.value)
        for pdf in parts:
            logs = [known.marginals(some)[0] for _, some in text_slices(pdf["word"].tolist())]
            yield pdf.assign(lattice=np.concatenate([np.zeros(0), *logs]) / math.log(10))

    scored = stored(counts.mapInPandas(run, "word string, c long, lattice double"), "word-scores")
    common = F.broadcast(scored.orderBy(F.desc("c"), "word").limit(cfg.common))
    met = tokens.join(common, "word").unionByName(tokens.join(common.select("word"), "word", "left_anti").join(scored, "word"))
    base = lambda c: F.log10((c + 1) / F.lit(float(total + distinct + 1)))
    sums = met.groupBy("row").agg(F.count_if(F.col("c") > 0).alias("known"), F.sum(base(F.col("c"))).alias("base"), F.sum("lattice").alias("lattice"))
    end = PieceLattice(lattice.value).end / math.log(10)
    return rows.drop("words").join(sums, "row", "left").fillna(0, ["known", "base", "lattice"]).select(
        "doc_id", (F.col("n") + 1).cast("long").alias("n_tokens"), (F.col("known") + int(ends > 0)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), (F.col("base") + base(F.lit(ends))).alias("base_score"), (F.col("lattice") + end).alias("score"))


def document_scores(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Log probabilities of ``documents``, a seventh of which is held out of training."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return score(docs, ~held_out, model).withColumn("held_out", held_out).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
