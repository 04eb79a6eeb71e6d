"""Learned models over posts and bursts, split by game so no game is in both training and test data."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from burstline.functions.text import word_tokens
from burstline.operators.joins import sized_broadcast
from burstline.sources.scratch import stored


def game_split(game_col: str = "game_id", test_share: float = 0.3, seed: int = 17):
    """'test' for a stable hash share of the games, else 'train'."""
    h = F.pmod(F.xxhash64(F.col(game_col), F.lit(seed)), F.lit(1000)) / 1000.0
    return F.when(h < test_share, F.lit("test")).otherwise(F.lit("train"))


def goal_post_classifier(posts: DataFrame, stopwords: Iterable[str] = (), num_features: int = 1 << 18,
                         test_share: float = 0.3) -> DataFrame:
    """Probability that each post follows a goal, from a logistic regression on hashed TF-IDF tokens.

    Trained on the posts of the training games; every post is scored.
    Returns comment_id, game_id, split, recent_goal, p_goal, predicted.
    """
    data = posts.select(
        "comment_id", "game_id", F.col("recent_goal").cast("double").alias("label"),
        word_tokens("body", stopwords).alias("tokens"), game_split("game_id", test_share).alias("split"),
    )
    pipe = Pipeline(stages=[
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=num_features),
        IDF(inputCol="tf", outputCol="features", minDocFreq=2),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=30, regParam=0.01),
    ])
    model = pipe.fit(data.where(F.col("split") == "train"))
    scored = model.transform(data)
    return scored.select(
        "comment_id", "game_id", "split", F.col("label").cast("int").alias("recent_goal"),
        vector_to_array("probability")[1].alias("p_goal"), F.col("prediction").cast("int").alias("predicted"),
    )


BURST_CLASSES = ("goal", "penalty", "other")


def burst_labels(docs: DataFrame, plays: DataFrame, horizon: int = 180) -> DataFrame:
    """'goal', 'penalty' or 'other' for each (game, midpoint): the official play within ``horizon`` s before it."""
    t = F.unix_seconds("event_datetime")
    lists = plays.groupBy("game_id").agg(
        F.collect_list(F.when(F.col("event_name") == "Goal", t)).alias("_g"),
        F.collect_list(F.when(F.col("event_name") == "Penalty", t)).alias("_p"),
    )
    mid = F.col("mid_window")

    def near(c):
        return F.coalesce(F.exists(c, lambda x: ((mid - x) >= 0) & ((mid - x) < horizon)), F.lit(False))

    j = docs.join(lists, ["game_id"], "left")
    label = F.when(near("_g"), "goal").when(near("_p"), "penalty").otherwise("other")
    return j.select("game_id", "mid_window", label.alias("label"))


def burst_event_classifier(doc_terms: DataFrame, labels: DataFrame, test_share: float = 0.3,
                           smoothing: float = 1.0, doc_length: int = 100) -> DataFrame:
    """Multinomial naive Bayes over burst documents' token counts, as aggregates and joins.

    Counts are damped to log(1 + tf), since burst documents repeat their
    busiest posts many times, and scaled to ``doc_length`` tokens per document
    so that long bursts do not decide the class by their length alone.

    ``doc_terms`` has (game_id, mid_window, token, tf); ``labels`` has
    (game_id, mid_window, label).  Both are read several times, so give written ones.
    Class-token counts come from the training games; every document is scored from its own
    token counts, so no document is ever gathered into one row.  What is kept of a document or
    a token is one row, and the counts are joined to those where they lie.  Returns game_id,
    mid_window, split, label, predicted and the predicted class's posterior.
    """
    key = ["game_id", "mid_window"]
    docs = labels.withColumn("split", game_split("game_id", test_share))
    damped = F.log1p(F.col("tf"))
    sums = stored(doc_terms.groupBy(*key).agg(F.sum(damped).alias("_sum")), "document-lengths")
    doc_terms = doc_terms.join(sized_broadcast(sums), key).withColumn("tf", damped * F.lit(float(doc_length)) / F.col("_sum")).drop("_sum")
    train = docs.where(F.col("split") == "train")
    of_class = lambda c: F.sum(F.when(F.col("label") == c, F.col("tf"))).alias(c)
    class_tok = stored(doc_terms.join(sized_broadcast(train), key).groupBy("token").agg(*map(of_class, BURST_CLASSES)), "class-tokens")
    vocab = class_tok.agg(F.count(F.lit(1))).scalar()
    class_tot = class_tok.agg(*(F.sum(c).alias(c) for c in BURST_CLASSES)).unpivot([], list(BURST_CLASSES), "label", "total")
    n_train = train.agg(F.count(F.lit(1))).scalar()
    prior = train.groupBy("label").agg(F.count(F.lit(1)).alias("n_docs"))
    classes = prior.join(class_tot, ["label"], "left").select(
        F.col("label").alias("cls"),
        F.log(F.col("n_docs") / n_train).alias("log_prior"),
        F.log(F.lit(smoothing) / (F.coalesce("total", F.lit(0)) + smoothing * vocab)).alias("log_unseen"),
    )
    classes = F.broadcast(classes)
    gain = lambda c: F.sum(F.col("tf") * F.log((F.coalesce(c, F.lit(0.0)) + smoothing) / smoothing)).alias(c)
    seen = doc_terms.join(sized_broadcast(class_tok), ["token"], "left").groupBy(*key).agg(F.sum("tf").alias("n_tokens"), *map(gain, BURST_CLASSES))
    seen = seen.unpivot([*key, "n_tokens"], list(BURST_CLASSES), "cls", "gain")
    grid = docs.withColumn("cls", F.explode(F.array(*[F.lit(c) for c in BURST_CLASSES]))).join(classes, ["cls"])
    s = grid.join(seen, [*key, "cls"], "left")
    s = s.withColumn("score", F.col("log_prior") + F.coalesce("n_tokens", F.lit(0)) * F.col("log_unseen")
                     + F.coalesce("gain", F.lit(0.0)))
    w = Window.partitionBy("game_id", "mid_window")
    s = s.withColumn("_max", F.max("score").over(w))
    s = s.withColumn("_z", F.sum(F.exp(F.col("score") - F.col("_max"))).over(w))
    best = s.withColumn("_r", F.row_number().over(w.orderBy(F.desc("score"), "cls"))).where(F.col("_r") == 1)
    return best.select(
        "game_id", "mid_window", "split", "label", F.col("cls").alias("predicted"),
        (F.lit(1.0) / F.col("_z")).alias("posterior"),
    )
