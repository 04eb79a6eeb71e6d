"""Growing the goal word list from TF-IDF terms of bursts that follow goals."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burstline.config import GOAL_WORDS, DetectorConfig
from burstline.operators import detect, evaluate, lexicon
from burstline.plans.chain import Chain
from burstline.sources.scratch import stored


def _score(c: Chain, words: tuple[str, ...]) -> tuple[int, float, float]:
    cfg = DetectorConfig(lexicon=words)
    seconds = detect.post_seconds(c.forum_posts, {"goal": words})
    votes = detect.vote(seconds, "hits_goal", (cfg.classify_size,), cfg)
    preds = detect.cluster_predictions(detect.candidate_events(votes, cfg.threshold), cfg.gap, cfg.keep_last)
    row = evaluate.summarize(evaluate.score_predictions(preds, c.goals)).collect()[0]
    return row.games_scored, row.mean_precision, row.mean_recall


def _f1(p, r) -> float:
    if not p or not r:
        return 0.0
    return 2 * p * r / (p + r)


def grow_lexicon(spark: SparkSession, data_dir: str, per_round: int = 5) -> DataFrame:
    """Each round mines the tokens of burst documents just after goals with the highest lift
    over all burst documents (weighted by their frequency near goals), adds up to
    ``per_round`` new ones and reruns detection; growth stops when the F1 of mean
    precision and recall stops improving.  Only ``per_round`` tokens reach the
    driver per round; the posts are written once and read back by every round.
    """
    c = Chain(spark, data_dir)
    c.use("forum_posts", stored(c.forum_posts.select("game_id", "created_utc", "body"), "forum-posts"))
    scores = lexicon.term_scores(c.forum_posts, stored(c.bursts("forum"), "bursts"), c.goal_lists, c.detector.size)
    is_near = F.col("near_goal").isNotNull()
    per_token = stored(scores.groupBy("token").agg(
        F.sum(F.when(is_near, F.col("tf"))).alias("near_tf"), F.sum("tf").alias("all_tf"),
        F.count(F.when(is_near, 1)).alias("near_docs"),
    ), "token-sums")
    totals = per_token.agg(F.sum("near_tf").alias("n"), F.sum("all_tf").alias("a"))
    lift = (F.col("near_tf") / totals.select("n").scalar()) / (F.col("all_tf") / totals.select("a").scalar())
    near = stored(per_token.where(F.col("near_docs") >= 3).withColumn("weight", lift * F.log1p("near_tf")), "near-tokens")
    words = tuple(GOAL_WORDS)
    history = []
    games, p, r = _score(c, words)
    history.append((0, list(words), [], games, p, r))
    best = _f1(p, r)
    for k in count(1):
        known = F.array(*[F.lit(w) for w in words])
        fresh = near.where(~F.array_contains(known, F.col("token")) & F.col("token").rlike(r"^\p{L}+$"))
        added = [row.token for row in fresh.orderBy(F.desc("weight"), "token").limit(per_round).collect()]
        if not added:
            break
        trial = words + tuple(added)
        games, p, r = _score(c, trial)
        history.append((k, list(trial), added, games, p, r))
        if _f1(p, r) <= best:
            break
        best, words = _f1(p, r), trial
    return spark.createDataFrame(
        history,
        "round int, lexicon array<string>, added array<string>, games_scored bigint, mean_precision double, mean_recall double",
    )
