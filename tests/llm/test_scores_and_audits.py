"""Lattice scores, filter audit and source divergence against brute force.  All texts are made up for the tests."""

import math
import os
import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from burstline.llm import filter_audit, piece_lattice, source_divergence

LOWER = str.maketrans(piece_lattice.CAPITALS, piece_lattice.SMALL)
SCHEMA = "doc_id long, text string, lang string, source string, n long, terms int"  # the last two clash with inner names


def texts() -> list[str | None]:
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 4))) for _ in range(60)]
    some = [" ".join(rng.choice(words) + rng.choice(["", "", "", ",", "."]) for _ in range(rng.randint(1, 160))) for _ in range(60)]
    odd = [None, "", " \n\t ", "One", "a\x00b c d\u0085e", "B-C b,C it's 日本 😀 #", "A" * 70, "long " * 30_000, "x" * 20_000]
    return [*odd, *some, *some[:9], some[0].upper(), "abcdefgh12345678ijklmnopXY " * 2 + "abcdefgh12345678ijklmnopZY " + "w " * 60]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, [None, "", "aa", "bb"][min(i % 5, 3)], [None, "s", "t", "Ü", "u"][i * 7 % 11 % 5], 1, 2) for i, t in enumerate(texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def model() -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_marginal_sums_over_all_segmentations():
    weights = {"▁": 4.0, "▁a": 3.0, "a": 2.0, "b": 2.0, "ab": 5.0, "ba": 1.0, "▁ab": 1.0, "aba": 0.5, piece_lattice.END: 1.0}
    weights |= {chr(piece_lattice.BYTES + b): 0.01 for b in range(256)}
    total = sum(weights.values())
    lattice = piece_lattice.PieceLattice(weights)

    def ways(text: str) -> list[list[str]]:
        return [[text[:n], *rest] for n in range(1, len(text) + 1) if text[:n] in weights for rest in ways(text[n:])] if text else [[]]

    some, times = ["a", "abab", "bbaba", "c", "aéb"], [1.0, 2.0, 3.0, 1.0, 4.0]
    expected = Counter()
    import numpy as np

    got, uses = lattice.marginals(some, np.array(times))
    for word, n, log in zip(some, times, got, strict=True):
        paths = {tuple(w): math.prod(weights[p] / total for p in w) for w in ways(lattice.spelled(word))}
        assert math.isclose(log, math.log(sum(paths.values())))
        for path, p in paths.items():
            for piece in path:
                expected[piece] += n * p / sum(paths.values())
    assert {p: round(u, 9) for p, u in zip(weights, uses) if u} == {p: round(u, 9) for p, u in expected.items()}


def test_scores_match_plain_counts_and_learn(spark, docs):
    rows = {r.doc_id: r for r in piece_lattice.score(docs, F.col("doc_id") % 3 != 0, model(), piece_lattice.LatticeConfig(common=20)).collect()}
    own = {i: [w.translate(LOWER) for w in words(t)] for i, t in enumerate(texts())}
    counts = Counter(w for i, ws in own.items() if i % 3 for w in [*ws, None])
    total, terms = sum(counts.values()), len(counts)
    prior = piece_lattice.PieceLattice(piece_lattice.vocabulary_weights(model()))
    better = 0
    for i, ws in own.items():
        r = rows[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(ws) + 1, sum(counts[w] > 0 for w in [*ws, None]), total)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 1) / (total + terms + 1)) for w in [*ws, None]))
        if i % 3 == 0 and len(ws) > 5:
            better += r.score > (prior.marginals(ws)[0].sum() + prior.end) / math.log(10)
    assert len(rows) == len(own) and better >= 15
    assert piece_lattice.score(docs.limit(0), F.lit(True), model()).count() == 0
    untrained = piece_lattice.score(docs.where("doc_id < 4"), F.lit(None).cast("boolean"), model()).collect()
    assert {(r.n_known, r.train_tokens, r.base_score) for r in untrained} == {(0, 0, 0.0)}


def test_repeated_rows_are_scored_each(spark):
    twice = spark.createDataFrame([(1, "a b"), (1, "a b"), (1, "c")], "doc_id long, text string")
    got = Counter((r.n_tokens, r.n_known, r.train_tokens) for r in piece_lattice.score(twice, F.lit(True), model()).collect())
    assert got == {(3, 3, 8): 2, (2, 2, 8): 1}


def test_filter_steps_match_brute_force(spark, docs):
    labels = spark.createDataFrame([(i, [None, 1, 0][i % 3], i % 2) for i in range(0, 90, 2)] + [(3, 1, 1), (5, 0, None)], "doc_id long, quality int, toxic int")
    marks = {r.doc_id: (r.quality == 1, r.toxic == 1) for r in labels.collect()}
    counts, seen = defaultdict(lambda: [0, 0, 0]), set()
    sources = {r.doc_id: r.source or "" for r in docs.select("doc_id", "source").collect()}
    for i, text in enumerate(texts()):
        text, w = text or "", words(text)
        fails = {"A": len(w) < 50, "B": 100 * len(set(w)) < 65 * len(w), "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
                 "D": bool(re.search(r"[#$%&*|]", text)), "E": text in seen}
        seen.add(text)
        for k, n in enumerate((1, *marks.get(i, (0, 0)))):
            counts[sources[i], "".join(f for f, bad in fails.items() if bad)][k] += n
    expected, removed = {}, Counter()
    for part in set(sources.values()):
        own = {f: n for (p, f), n in counts.items() if p == part}
        for order in map("".join, permutations("ABCDE")):
            for k, x in enumerate(order):
                total = lambda of, test: sum(n[of] for f, n in own.items() if test(x in f, bool(set(order[:k]) & set(f))))
                new = lambda bad, gone: bad and not gone
                expected[part, order, k + 1] = [total(0, lambda bad, gone: not bad and not gone), total(0, new), total(0, lambda bad, gone: bad and gone),
                                                own.get(x, [0])[0], total(1, new), total(2, new)]
                removed[part, x] += total(0, new)
    got = filter_audit.audit(docs, labels).collect()
    assert len(got) == len(expected) == 600 * len(set(sources.values()))
    for part, order, step, *numbers in got:
        assert numbers == [*expected[part, order, step], removed[part, order[step - 1]]]
    assert filter_audit.audit(docs.limit(0), labels).count() == 0
    assert filter_audit.audit(docs, labels.limit(0)).where("good_lost + toxic_lost > 0").count() == 0


def test_words_that_share_hash_slots_or_ends_stay_apart():
    import numpy as np

    some = ["abcdefgh-1-ijklmnop abcdefgh-2-ijklmnop abcdefgh-1-ijklmnop", "", "é é É", "abcdefgh-1-ijklmnop"]
    raw = [t.encode() for t in some]
    data, offsets = np.frombuffer(b"".join(raw), np.uint8), np.cumsum([0, *map(len, raw)])
    counts, start, end = filter_audit.transduce(data, offsets)
    text = np.searchsorted(offsets, start, "right") - 1
    assert [b"".join(raw)[a:b].decode() for a, b in zip(start, end)] == [w for t in some for w in t.split()]
    assert filter_audit.distinct_words(data, text, start, end, 4).tolist() == [2, 0, 2, 1]
    assert counts[:, 1].tolist() == [len(t) for t in some]


def divergences(rows: list[tuple], top: int) -> set[tuple]:
    have, uses, groups = defaultdict(Counter), defaultdict(Counter), set()
    for text, lang, source in rows:
        found = re.findall(source_divergence.TERM, (text or "").translate(LOWER))
        groups.add((lang or "", source or ""))
        have[lang or ""].update(set(found))
        uses[lang or "", source or ""].update(found)
    out = set()
    for lang in {x for x, _ in groups}:
        kept = [t for t, n in have[lang].items() if n >= 3]
        sources = [s for x, s in groups if x == lang]

        def shares(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 1) // (total + len(kept)) for t in kept}

        own = {s: shares(uses[lang, s]) for s in sources}
        whole = shares(sum((uses[lang, s] for s in sources), Counter()))
        for s in sources:
            near = sorted((-sum((own[s][t] - own[o][t]) ** 2 // own[o][t] for t in kept), o.encode()) for o in sources if o != s)
            more = sorted((-((own[s][t] - whole[t]) ** 2 // whole[t]), t.encode()) for t in kept if uses[lang, s][t] and own[s][t] > whole[t])
            out |= {(lang, s, part, item.decode(), -v, i) for part, ranked in (("pair", near), ("term", more[:top])) for i, (v, item) in enumerate(ranked, 1)}
    return out


@pytest.mark.parametrize("held", [5, 1_000_000])
def test_divergence_matches_brute_force(spark, docs, held):
    cfg = source_divergence.DivergenceConfig(top=7, held=held)
    got = source_divergence.divergence(docs, cfg).collect()
    expected = divergences([(r.text, r.lang, r.source) for r in docs.collect()], 7)
    assert len(got) == len(expected) and set(map(tuple, got)) == expected
    assert source_divergence.divergence(docs.limit(0), cfg).count() == 0


def test_terms_leave_a_task_once_a_source(spark):
    texts = ["Aa, aa b.", "(aa) B", "c aa;b"]
    docs = spark.createDataFrame([(t, "x", s) for s in "st" for t in texts], "text string, lang string, source string").coalesce(1)
    got = [(r.source, r.term, r.docs, r.n) for r in source_divergence.term_uses(docs, 100).collect()]
    assert sorted(got) == [(s, *x) for s in "st" for x in (("aa", 3, 4), ("b", 3, 3), ("c", 1, 1))]


def test_shares_of_large_counts_are_exact():
    import numpy as np

    counts, whole = [0, 1, 999, 10**12 + 7, 5 * 10**14, 10**15 - 1], 10**15
    assert source_divergence.share(np.array(counts), whole).tolist() == [1 + 10**9 * (n + 1) // whole for n in counts]


def test_sources_without_common_terms(spark):
    rows = [(1, "12", "aa", "s"), (1, "x", "aa", "t"), (2, None, "bb", "s")]
    got = source_divergence.divergence(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()
    assert set(map(tuple, got)) == {("aa", "s", "pair", "t", 0, 1), ("aa", "t", "pair", "s", 0, 1)}
