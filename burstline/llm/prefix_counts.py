"""Exact token counts at every prefix of a text, for a SentencePiece BPE model.

For each prefix the dynamic programme keeps its last token: the one vocabulary
entry that ends there and stays apart from the last token before it when the
two are merged as one string.  The count of the prefix follows from the shorter
one, so truncation and budget questions need no second encoding.
"""

from __future__ import annotations

import os
import re
from bisect import bisect_right
from collections.abc import Iterator
from functools import cache
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE = "▁"
REMEMBERED = 400_000


class PrefixCounter(dict):
    """Counts of a model's tokens; maps a chunk of text to its number of tokens and remembers it.

    No vocabulary entry holds a space after another character, so nothing merges
    across that border and a text's count is the sum over its chunks.
    """

    def __init__(self, model: bytes):
        import sentencepiece as spm

        sp = spm.SentencePieceProcessor(model_proto=model)
        plain = [i for i in range(sp.get_piece_size()) if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) or sp.is_unused(i))]
        self.score = {sp.id_to_piece(i): sp.get_score(i) for i in plain}
        if any(SPACE in p.lstrip(SPACE) for p in self.score):
            raise ValueError("the model has entries that span words")
        # The two parts that merging joins last; an entry that it never builds can't be a last token.
        self.halves = {p: parts for p in self.score if len(p) > 1 and len(parts := self.merged(p, 2)) == 2}
        self.tokens = {p for p in self.score if len(p) == 1 or p in self.halves}
        self.apart: dict[tuple[str, str], bool] = {}
        self.longest = max(map(len, self.tokens))
        line = "" if any("\n" in p for p in self.score) else "\n"
        self.chunks = re.compile(f"{SPACE}*[^{SPACE}{line}]+|{SPACE}+" + (f"|{line}" if line else ""))

    def merged(self, text: str, until: int = 1) -> list[str]:
        """Plain merging, best score first, then leftmost, down to ``until`` parts."""
        parts = list(text)
        while len(parts) > until:
            best, at = None, -1
            for i in range(len(parts) - 1):
                s = self.score.get(parts[i] + parts[i + 1])
                if s is not None and (best is None or s > best):
                    best, at = s, i
            if best is None:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def prefixes(self, chunk: str) -> list[int]:
        """Token counts of the chunk's prefixes, the empty one first."""
        counts, last, tokens = [0], [""], self.tokens
        for end in range(1, len(chunk) + 1):
            for start in range(end - 1, max(0, end - self.longest) - 1, -1):
                token = chunk[start:end]
                if token in tokens and (not last[start] or self._follows(last[start], token)):
                    counts.append(counts[start] + 1)
                    last.append(token)
                    break
            else:  # a character outside the vocabulary is one token a byte
                counts.append(counts[-1] + len(chunk[end - 1].encode("utf-8", "surrogatepass")))
                last.append("")
        return counts

    def _follows(self, before: str, token: str) -> bool:
        """Whether merging keeps two neighbouring tokens apart.

        Their merges are undone, latest first.  The tokens aren't apart if, at any
        moment, what touches at the border would have merged sooner.
        """
        found = self.apart.get((before, token))
        if found is None:
            if len(self.apart) > REMEMBERED:
                self.apart.clear()
            a, b, soonest, ties = before, token, float("-inf"), False
            while True:
                s = self.score.get(a + b)
                if s is not None and (s > soonest or ties and s == soonest):
                    found = False
                    break
                left, right = self.halves.get(a), self.halves.get(b)
                if left is None and right is None:
                    found = True
                    break
                if right is None or left is not None and self.score[a] < self.score[b]:
                    soonest, ties, a = self.score[a], False, left[1]
                else:  # the border lies left of this merge, thus wins a tie
                    soonest, ties, b = self.score[b], True, right[0]
            self.apart[before, token] = found
        return found

    def __missing__(self, chunk: str) -> int:
        if len(self) > REMEMBERED:
            self.clear()
        n = self[chunk] = self.prefixes(chunk)[-1]
        return n

    def split(self, text: str) -> list[str]:
        return self.chunks.findall(SPACE + text.replace(" ", SPACE)) if text else []

    def count(self, text: str) -> int:
        return sum(map(self.__getitem__, self.split(text)))

    def fitting(self, text: str, budget: int) -> int:
        """Length in characters of the longest prefix with at most ``budget`` tokens, whatever longer ones have."""
        chunks = self.split(text)
        totals = list(accumulate(map(self.__getitem__, chunks), initial=0))
        k = bisect_right(totals, budget) - 1
        length = sum(map(len, chunks[:k]))
        if k < len(chunks):
            length += max(i for i, n in enumerate(self.prefixes(chunks[k])) if totals[k] + n <= budget)
        return max(0, length - 1)  # without the space that the model puts in front


@cache
def _counter(model: bytes) -> PrefixCounter:
    return PrefixCounter(model)




def token_counts(docs: DataFrame, model: bytes, limit: int = 4096) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit, fitting_chars) for every row; null and empty texts have no token.

    fitting_chars is the length of the longest prefix within ``limit`` tokens.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = _counter(shared.value)
        for pdf in parts:
            texts = [t or "" for t in pdf["text"]]
            n = [counter.count(t) for t in texts]
            yield pd.DataFrame({"doc_id": pdf["doc_id"], "n_bytes": [len(t.encode("utf-8", "surrogatepass")) for t in texts], "n_tokens": n,
                                "fitting_chars": [counter.fitting(t, limit) if k > limit else len(t) for t, k in zip(texts, n, strict=True)]})

    out = docs.select("doc_id", "text").mapInPandas(run, "doc_id long, n_bytes long, n_tokens long, fitting_chars long")
    return out.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"), "fitting_chars")


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of ``documents`` under the 32k SentencePiece vocabulary."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    return token_counts(spark.read.parquet(f"{data_dir}/documents.parquet"), model)
