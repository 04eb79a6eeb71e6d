"""Learned models reach a held-out accuracy above chance on inputs with a planted signal."""

import datetime as dt
import random

from pyspark.sql import functions as F

from burstline.operators import learn


def test_goal_post_classifier_held_out(spark):
    rng = random.Random(5)
    rows = []
    for g in range(40):
        for i in range(60):
            y = i % 3 == 0
            # Made-up post texts for the test: goal posts carry cheering words.
            words = ["what", "a", "shot", "ice", "line"] + (["goooal", "celly"] if y else ["faceoff", "icing"])
            rng.shuffle(words)
            rows.append((f"c{g}_{i}", f"game{g}", " ".join(words), int(y)))
    posts = spark.createDataFrame(rows, "comment_id string, game_id string, body string, recent_goal int")
    scored = learn.goal_post_classifier(posts)
    test = scored.where(F.col("split") == "test")
    acc = test.agg(F.avg((F.col("predicted") == F.col("recent_goal")).cast("double"))).first()[0]
    assert test.count() > 0 and acc > 0.9
    assert scored.count() == posts.count()


def test_burst_event_classifier_held_out(spark):
    rng = random.Random(9)
    terms, labels = [], []
    vocab = {"goal": ["goooal", "celly", "score"], "penalty": ["hooking", "box", "ref"], "other": ["shift", "puck", "line"]}
    for g in range(30):
        for m in range(12):
            label = ["goal", "penalty", "other"][m % 3]
            labels.append((f"g{g}", m, label))
            for tok in vocab[label] + ["the", "a"]:
                terms.append((f"g{g}", m, tok, rng.randint(1, 9)))
            terms.append((f"g{g}", m, rng.choice(sum(vocab.values(), [])), 1))
    t = spark.createDataFrame(terms, "game_id string, mid_window long, token string, tf long")
    lab = spark.createDataFrame(labels, "game_id string, mid_window long, label string")
    out = learn.burst_event_classifier(t, lab)
    test = out.where(F.col("split") == "test")
    acc = test.agg(F.avg((F.col("predicted") == F.col("label")).cast("double"))).first()[0]
    assert out.count() == lab.count() and acc > 0.9


def test_burst_labels_horizon(spark):
    ts = dt.datetime(2021, 1, 1)
    plays = spark.createDataFrame([("g", "Goal", ts)], "game_id string, event_name string, event_datetime timestamp")
    base = int(ts.replace(tzinfo=dt.timezone.utc).timestamp())
    docs = spark.createDataFrame([("g", base + d) for d in (-1, 0, 179, 180)], "game_id string, mid_window long")
    got = [r.label for r in learn.burst_labels(docs, plays).orderBy("mid_window").collect()]
    assert got == ["other", "goal", "goal", "other"]
