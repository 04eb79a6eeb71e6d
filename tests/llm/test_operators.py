"""The training-data operators on small rows, odd ones included.  All texts are made up for the tests."""

import os
import random
import zlib
from hashlib import sha1, sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from burstline.llm import contamination, language, prefix_counts, quality_rules, sketch_dedup, token_archive, toxicity, warc, word_transducer

RNG = random.Random(3)
VOCABULARY = ["".join(RNG.choice("abcdefghij") for _ in range(RNG.randint(2, 8))) for _ in range(400)]
SCHEMA = "doc_id long, text string, lang string, n_shingles int"  # the last name clashes with results


def prose(words: int) -> str:
    out = [RNG.choice(VOCABULARY) for _ in range(words)]
    return " ".join(w + "." if i % 9 == 8 else w for i, w in enumerate(out)) + "."


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "aa", None) for i, t in enumerate(texts)], SCHEMA)


ODD = [None, "", " \n\t ", "one", "é 日本 <|endoftext|> Don't  12ab\n\n x", "long " * 30_000]


def model(name: str):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    with open(path, "rb") as f:
        return f.read()


def test_near_duplicates_match_brute_force(spark):
    base = [prose(120) for _ in range(6)]
    texts = [*ODD, *base, *base[:2]]
    for t in base:
        words = t.split()
        for changes in (2, 4, 12, 30):
            copy = words.copy()
            for _ in range(changes):
                copy[RNG.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    cfg = sketch_dedup.SketchConfig()
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append(set(zip(*(w[k:] for k in range(5)))) or ({tuple(w)} if w else set()))
    group = list(range(len(texts)))
    for a in group[:]:
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in sketch_dedup.near_duplicates(frame(spark, texts), cfg).collect()}
    assert got == {i: (len(s), group[i], group[i] == i) for i, s in enumerate(sets)}
    assert sketch_dedup.near_duplicates(frame(spark, texts).limit(0), cfg).count() == 0


def test_sketches_merge_and_estimate():
    cfg = sketch_dedup.SketchConfig()
    x = np.random.default_rng(1).integers(0, 2**63, 3000, dtype=np.uint64)
    a, b = (sketch_dedup.registers(s, cfg) for s in (x[:2000], x[1000:]))
    assert (sketch_dedup.merge(a, b) == sketch_dedup.registers(x, cfg)).all()
    found = sketch_dedup.estimate(a[None], b[None], np.array([2000.0]), np.array([2000.0]), cfg)[0]
    assert abs(found - 1 / 3) < 0.25


def edited(text: str, at: int) -> str:
    words = text.split()
    return " ".join([*words[:at], "changed", *words[at + 1 :]])


def test_benchmark_leaks(spark):
    items = [prose(30), "too short", None, prose(20)]
    changed = items[0].split()
    changed[7] = changed[19] = "other"
    texts = [*ODD, prose(15) + " " + " ".join(changed) + " " + prose(9), items[3], prose(200)]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.n_equal for r in contamination.leaks(frame(spark, texts), bench).collect()}
    assert got == {(6, 0): 28, (7, 3): 20}
    assert contamination.leaks(frame(spark, texts), bench.limit(0)).count() == 0


def leaked(spark, pairs):
    bench = spark.createDataFrame([(i, item) for i, (item, _) in enumerate(pairs)], "item_id long, text string")
    return {r.doc_id for r in contamination.leaks(frame(spark, [text for _, text in pairs]), bench).collect() if r.doc_id == r.item_id}


def test_parts_of_benchmark_items(spark):
    long, item = prose(200), prose(30)
    words = item.split()
    texts = [(long, prose(40) + " " + " ".join(long.split()[50:150]) + " " + prose(40)),
             (item, " ".join([prose(20), *words[:15], "added", *words[15:], prose(20)])),
             (item, " ".join([prose(20), *words[:14], *words[15:], prose(20)])), (item, prose(90))]
    assert leaked(spark, texts) == {0, 1, 2}


def test_benchmark_items_with_many_changed_or_few_words(spark):
    pairs = []
    for kept in ("1110", "11010", "10101"):
        item = prose(20)
        pairs.append((item, " ".join([prose(20), *(w if kept[i % len(kept)] == "1" else "other" for i, w in enumerate(item.split())), prose(20)])))
    pairs += [(item, f"{prose(20)} {item} {prose(20)}") for item in ("qa", "qb qc", "qd qe qf", "qg qh qi qj qk ql qm")]
    pairs.append(("qn qo qp qq", "qn qo qp other"))
    assert leaked(spark, pairs) == set(range(7))


def test_token_counts_match_the_library(spark):
    import sentencepiece as spm

    sp = spm.SentencePieceProcessor(model_proto=(data := model("piece_bpe_32k.model")))
    texts = [*ODD, prose(50), "".join(RNG.choice("  \n\taabe▁é日😀0") for _ in range(300))]
    got = {r.doc_id: r for r in prefix_counts.token_counts(frame(spark, texts), data, limit=40).collect()}
    for i, t in enumerate(texts):
        assert got[i].n_tokens == len(sp.encode(t or ""))
        assert len(sp.encode((t or "")[: got[i].fitting_chars])) <= 40
    counter = prefix_counts.PrefixCounter(data)
    assert all(counter.count(texts[6][:k]) == len(sp.encode(texts[6][:k])) for k in range(80))


def test_token_archive_round_trip(spark):
    from tokenizers import Tokenizer

    text = model("word_bpe_49k.json").decode()
    texts = [*ODD, prose(300), "Don't ABC é é Σας x12,.\"q\""]
    ids = [[*e.ids, 1] for e in Tokenizer.from_str(text).encode_batch([t or "" for t in texts], add_special_tokens=False)]
    archive = token_archive.write_archive(frame(spark, texts), text, segment_tokens=500)
    starts = np.cumsum([0, *map(len, ids)])
    want = [(i, int(starts[i]), len(x), zlib.crc32(np.array(x, "<u4").tobytes())) for i, x in enumerate(ids)]
    assert sorted(map(tuple, token_archive.read_archive(archive).collect())) == want
    data = bytearray(archive.orderBy("n_tokens", ascending=False).first().data)
    data[-1] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        list(token_archive.Segment(bytes(data)).documents())


def test_pieces_have_the_same_ids_alone_and_in_texts():
    encoder = token_archive.PieceIds(model("word_bpe_49k.json").decode())
    parts = [*"abISt'  .,19é́̇İıßŁœÀ×÷ŉª\n\t_-\xa0ͅΣσб中<|>½", "<|endoftext|>", "'s", "'RE"]
    texts = ["".join(RNG.choices(parts, k=RNG.randrange(1, 40))) for _ in range(3000)]
    found = encoder.tokenizer.encode_batch(texts, add_special_tokens=False)
    for _ in range(2):  # pieces are new first, then known
        assert encoder.encode(texts, b"") == [np.array(e.ids, "<u4").tobytes() for e in found]


def test_transducer_codec_matches_the_library(spark):
    from tokenizers import Tokenizer

    text = model("byte_bpe_50k.json").decode()
    tokenizer = Tokenizer.from_str(text)
    texts = [*ODD, prose(300), "a  b\xa0\n\nc \x85 d's 'tis it's"]
    got = {r.doc_id: r for r in word_transducer.encode(frame(spark, texts), text, words=50).collect()}
    for i, t in enumerate(texts):
        ids = tokenizer.encode(t or "", add_special_tokens=False).ids
        assert np.frombuffer(bytes(got[i].ids), "<u4").tolist() == ids
        assert got[i].decoded == tokenizer.decode(ids, skip_special_tokens=False)
    first = word_transducer.round_trip(frame(spark, texts[6:7]), text).first()
    assert first.decoded_sha256 == sha256(texts[6].encode()).hexdigest()


def test_web_archive(spark, tmp_path):
    pages = [(3, "http://a.example/x y", "<p>é</p>"), (1, None, "<p>é</p>"), (2, "http://b.example", None), (4, "http://b.example", "WARC/1.1\r\n\r\nq\n")]
    warc.write_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path / "w"), version=2)
    got = {r.page_id: r for r in warc.read_pages(spark, str(tmp_path / "w")).collect()}
    assert {i: r.refers_to for i, r in got.items()} == {1: None, 2: None, 3: 1, 4: None}
    assert all(r.payload_bytes == len((h or "").encode()) for i, _, h in pages for r in [got[i]])
    for version in (1, 2):
        assert [r.block for r in warc.read_arc(warc.write_arc([("u", "20200101000000", b"a\n\nb")], version))] == [b"a\n\nb"]
    assert warc.digest(b"") == warc.b32encode(sha1(b"").digest()).decode()


def test_quality_measures_and_bound():
    assert quality_rules.text_measures("a b c a b c d\n\na b c a b c d\n#x") == (15, 16, 1, 1, 14, 3)
    assert quality_rules.text_measures(None) == (0, 0, 0, 0, 0, 0)
    assert abs(quality_rules.upper_bound(0, 100, 0.05) - (1 - 0.05 ** (1 / 100))) < 1e-6
    assert quality_rules.upper_bound(3, 3, 0.05) == 1


def test_misspelled_and_quoted_terms():
    terms = toxicity.TermAutomaton({"idiot": False, "scum": False, "lowei": True}, 5)
    words = {"idiot": 1, "idoit": 0, "idot": 2, "idiott": 2, "idxot": 2, "scum": 1, "scam": 0, "loweischaft": 1, "the": 0, "loxei": 2}
    assert {w: terms[w] for w in words} == words
    assert toxicity.match_counts("you idiot", terms, 8) == [1, 0, 0, 0]
    assert toxicity.match_counts('they said "you idiot" to us', terms, 8) == [0, 0, 1, 0]
    assert toxicity.match_counts(None, terms, 8) == [0, 0, 0, 0]


def test_toxicity_learns_from_labels(spark):
    texts = [prose(30) + (" you worthless scum" if i % 4 == 0 else "") for i in range(120)] + ODD
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(120)], "doc_id long, toxic int")
    kept = {r.doc_id for r in toxicity.without_toxic(frame(spark, texts), labels).collect()}
    assert kept == {i for i in range(len(texts)) if i >= 120 or i % 4}


def test_copies_take_one_place_among_the_samples(spark, monkeypatch):
    monkeypatch.setattr(language.ByteNetwork, "fit", lambda self, texts, langs: texts)
    texts = [prose(12) for _ in range(6)]
    picked = language.train(frame(spark, texts * 10), F.lit(True), language.NetworkConfig(samples=4))
    assert len(picked) == len(set(picked)) == 4


def test_network_tells_languages_apart(spark):
    make = lambda letters: " ".join("".join(RNG.choice(letters) for _ in range(5)) for _ in range(60))
    rows = [(i, make("abcde" if i % 2 else "vwxyz"), "aa" if i % 2 else "zz", None) for i in range(80)] + [(80, None, "aa", None), (81, "12 !", "aa", None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    net = language.train(docs, docs["doc_id"] < 40)
    got = {r.doc_id: r for r in language.identify(docs, net).collect()}
    assert all(got[i].lang_pred == rows[i][2] for i in range(80))
    assert (got[80].lang_pred, got[81].lang_pred, got[80].score) == ("und", "und", 0)


def test_long_words_merge_as_in_the_library():
    from tokenizers import Tokenizer

    from burstline.llm import word_transducer
    model = word_transducer.read_model()
    merges, library = word_transducer.Merges(model), Tokenizer.from_str(model)
    library.no_truncation()
    rng = random.Random(4)
    for size in (*range(1, 60), 50_000):
        word = "".join(rng.choices("aabeinorstß漢", k=size))
        assert merges.ids(word) == library.encode(word, add_special_tokens=False).ids


def test_term_counts_are_passed_on_in_parts(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "COUNTED", 5)
    sample = spark.createDataFrame([(i % 2, f"common word{i}") for i in range(20)], "toxic int, text string").coalesce(1)
    rows = [r for r in toxicity._term_counts(sample).collect() if r.term == "common" and not r.stem]
    assert len(rows) > 2 and sum(r.n for r in rows) == 20
