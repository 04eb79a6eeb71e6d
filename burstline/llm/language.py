"""Language identification by a bidirectional gated recurrent network over bytes.

Every byte position gets a language distribution from the states left and right
of it; a document's distribution is their mean.  The network is trained here,
in numpy, by backpropagation through time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from burstline.llm.words import slices


@dataclass(frozen=True)
class NetworkConfig:
    """``samples`` excerpts of ``excerpt`` characters a language are the most that training uses.

    ``span`` is the number of bytes that the states run over before they start afresh.
    """

    units: int = 12
    span: int = 64
    samples: int = 800
    excerpt: int = 320
    epochs: int = 3
    batch: int = 128
    rate: float = 0.01
    seed: int = 5


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class ByteNetwork:
    """Two gated recurrent layers, one from each side, and a softmax over languages at every byte."""

    def __init__(self, languages: list[str], cfg: NetworkConfig):
        rng, h = np.random.default_rng(cfg.seed), cfg.units
        normal = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
        self.languages, self.cfg = languages, cfg
        # By direction: gate inputs of each byte (update, reset, candidate), then the recurrent weights.
        self.weights = [normal(256, 3 * h), normal(h, 3 * h), normal(256, 3 * h), normal(h, 3 * h),
                        normal(2 * h, len(languages)), np.zeros(len(languages), np.float32)]

    def _states(self, x: np.ndarray, way: int):
        """States of one direction, (span, rows, units), and what each step needs to run backwards."""
        table, rec = self.weights[2 * way : 2 * way + 2]
        n, rows, h = len(x), x.shape[1], self.cfg.units
        out, gates = np.empty((n, rows, h), np.float32), []
        state = np.zeros((rows, h), np.float32)
        for t in range(n) if way == 0 else range(n - 1, -1, -1):
            a, r = table[x[t]], state @ rec
            zr = _sigmoid(a[:, : 2 * h] + r[:, : 2 * h])
            z, reset = zr[:, :h], zr[:, h:]
            new = np.tanh(a[:, 2 * h :] + reset * r[:, 2 * h :])
            gates.append((t, state, z, reset, new, r[:, 2 * h :]))
            state = state + z * (new - state)
            out[t] = state
        return out, gates

    def positions(self, x: np.ndarray) -> np.ndarray:
        """Language probabilities at every position of ``x`` (span, rows), as (span, languages, rows)."""
        h, n = self.cfg.units, len(x)
        out = np.repeat(self.weights[5][None, :, None], n, 0).repeat(x.shape[1], 2)
        for way, times in enumerate((range(n), range(n - 1, -1, -1))):
            table, rec = (np.ascontiguousarray(w.T) for w in self.weights[2 * way : 2 * way + 2])
            table[: 2 * h] *= 0.5  # a gate is (1 + tanh(x / 2)) / 2
            rec[: 2 * h] *= 0.5
            top = np.ascontiguousarray(self.weights[4][way * h : way * h + h].T)
            state = np.zeros((h, x.shape[1]), np.float32)
            for t in times:
                a, r = table.take(x[t], axis=1), rec @ state
                gates, new = a[: 2 * h], r[2 * h :]
                gates += r[: 2 * h]
                np.tanh(gates, out=gates)
                gates += 1
                gates *= 0.5
                new *= gates[h:]
                new += a[2 * h :]
                np.tanh(new, out=new)
                new -= state
                new *= gates[:h]
                state += new
                out[t] += top @ state
        out -= out.max(1, keepdims=True)
        np.exp(out, out=out)
        out /= out.sum(1, keepdims=True)
        return out

    def gradients(self, x: np.ndarray, y: np.ndarray, mask: np.ndarray) -> tuple[float, list[np.ndarray]]:
        """Mean loss over the marked positions, and its gradient for each weight."""
        h, w = self.cfg.units, self.weights
        both = [self._states(x, way) for way in (0, 1)]
        states = np.concatenate([both[0][0], both[1][0]], 2)
        p = softmax(states @ w[4] + w[5])
        loss = -np.log(p[:, np.arange(len(y)), y] + 1e-9)[mask].mean()
        p[:, np.arange(len(y)), y] -= 1
        p *= mask[:, :, None] / mask.sum()
        grads = [np.zeros_like(a) for a in w]
        grads[4], grads[5] = np.tensordot(states, p, ([0, 1], [0, 1])), p.sum((0, 1))
        down = p @ w[4].T
        for way in (0, 1):
            later = np.zeros((x.shape[1], h), np.float32)
            table, rec = grads[2 * way], grads[2 * way + 1]
            for t, before, z, reset, new, r in reversed(both[way][1]):
                g = down[t, :, way * h : way * h + h] + later
                cand = g * z * (1 - new * new)
                upd, res = g * (new - before) * z * (1 - z), cand * r * reset * (1 - reset)
                into = np.concatenate([upd, res, cand * reset], 1)
                later = g * (1 - z) + into @ w[2 * way + 1].T
                rec += before.T @ into
                np.add.at(table, x[t], np.concatenate([upd, res, cand], 1))
        return float(loss), grads

    def fit(self, texts: list[str], labels: list[str]) -> ByteNetwork:
        """Adam over spans of the given excerpts."""
        cfg, rng = self.cfg, np.random.default_rng(self.cfg.seed)
        x, owner, mask = spans([t.encode("utf-8", "surrogatepass") for t in texts], cfg.span)
        y = np.array([self.languages.index(a) for a in labels])[owner]
        first, second, step = [np.zeros_like(w) for w in self.weights], [np.zeros_like(w) for w in self.weights], 0
        for _ in range(cfg.epochs):
            order = rng.permutation(len(owner))
            for at in range(0, len(order), cfg.batch):
                rows, step = order[at : at + cfg.batch], step + 1
                _, grads = self.gradients(x[:, rows], y[rows], mask[:, rows])
                for w, g, m, v in zip(self.weights, grads, first, second, strict=True):
                    m += 0.1 * (g - m)
                    v += 0.01 * (g * g - v)
                    w -= cfg.rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-7)
        return self

    def documents(self, texts: list[str], rows: int = 1024) -> np.ndarray:
        """Mean distribution over all bytes of each text; the texts are not empty."""
        x, owner, mask = spans([t.encode("utf-8", "surrogatepass") for t in texts], self.cfg.span)
        total = np.zeros((len(texts), len(self.languages)))
        for at in range(0, len(owner), rows):
            part = slice(at, at + rows)
            np.add.at(total, owner[part], (self.positions(x[:, part]) * mask[:, None, part]).sum(0).T)
        return total / total.sum(1, keepdims=True)


def softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(-1, keepdims=True))
    return x / x.sum(-1, keepdims=True)


def spans(texts: list[bytes], span: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of all texts in columns of ``span``, the text of each column, and which positions are filled."""
    sizes = np.array([len(t) for t in texts])
    columns = -(-sizes // span)
    x = np.frombuffer(b"".join(t.ljust(c * span, b"\0") for t, c in zip(texts, columns.tolist(), strict=True)), np.uint8)
    owner = np.repeat(np.arange(len(texts)), columns)
    left = sizes[owner] - (np.arange(len(owner)) - np.repeat(np.cumsum(columns) - columns, columns)) * span
    mask = np.arange(span)[:, None] < left[None, :]
    return np.ascontiguousarray(x.reshape(-1, span).T), owner, mask


def train(docs: DataFrame, learn: Column, cfg: NetworkConfig = NetworkConfig()) -> ByteNetwork | None:
    """A network from rows that match ``learn`` and have a text and a lang; None if there are none.

    Texts are cut into excerpts from end to end.  A hash picks ``cfg.samples`` of them for each language, from all its texts; copies of a
    text count once.
    """
    size, mark = cfg.excerpt, F.xxhash64("text").alias("m")
    known = docs.where(learn).where("lang is not null and text rlike '\\\\p{L}'")
    parts = known.select("lang", mark, F.ceil(F.length("text") / size).alias("n")).distinct().select("lang", "m", F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("i"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("m", "i"), "m", "i"))
    chosen = parts.withColumn("r", rank).where(F.col("r") <= cfg.samples).drop("r")
    # The last excerpt of a longer text ends with it.
    start = F.greatest(F.least(F.col("i") * size, F.length("text") - size), F.lit(0)).cast("int")
    # At most cfg.samples rows a language.
    found = known.select("lang", mark, "text").join(F.broadcast(chosen), ["lang", "m"]).select("lang", "m", "i", F.substring("text", start + 1, F.lit(size)).alias("part"))
    rows = found.where("part rlike '\\\\p{L}'").dropDuplicates(["lang", "m", "i"]).orderBy("lang", "m", "i").collect()
    if not rows:
        return None
    return ByteNetwork(sorted({r.lang for r in rows}), cfg).fit([r.part for r in rows], [r.lang for r in rows])


def identify(docs: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """(doc_id, lang_pred, score) for every row; `und` and 0 for texts that are null or have no letter."""
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        net = shared.value
        for pdf in parts:
            pred, score = np.full(len(pdf), "und", object), np.zeros(len(pdf))
            texts = pdf["text"].tolist()
            known = [i for i, t in enumerate(texts) if net and t and any(map(str.isalpha, t))]
            for a, b in slices([len(texts[i]) for i in known]):
                p = net.documents([texts[i] for i in known[a:b]])
                pred[known[a:b]] = np.array(net.languages, object)[p.argmax(1)]
                score[known[a:b]] = p.max(1)
            yield pd.DataFrame({"doc_id": pdf["doc_id"], "lang_pred": pred, "score": np.clip(score, 0, 1)})

    return docs.select("doc_id", "text").mapInPandas(run, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of each of ``documents``; a quarter of them, chosen by id, is held out from training."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    return identify(docs, train(docs, ~held_out)).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
