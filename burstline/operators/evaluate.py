"""Scoring of predicted event times against official plays.

Each prediction meets the list of its game's goals, which the rules of the game
keep short, so one join and one aggregate on the game give all scores.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SCORE_COLUMNS = ("game_id", "predicted_goal_times", "actual_goal_times", "precision", "recall")


def goal_events(plays: DataFrame, name: str = "Goal") -> DataFrame:
    """Official goals with epoch seconds and their 1-based rank in (time, index) order."""
    g = plays.where((F.col("event_name") == name) & F.col("event_datetime").isNotNull()).select(
        "game_id", F.unix_seconds("event_datetime").alias("g"), "event_index"
    )
    w = Window.partitionBy("game_id").orderBy("g", "event_index")
    return g.withColumn("rank", F.row_number().over(w))


def score_predictions(preds: DataFrame, goals: DataFrame, tolerance: int | str = 180, credit: str = "first",
                      include_empty: bool = False, keys: Iterable[str] = (), time_col: str = "goal_time") -> DataFrame:
    """Per game: precision (share of predictions near a goal) and recall (share of goals found).

    ``credit='first'`` lets each prediction credit only the first goal in
    range, even one already credited; ``credit='any'`` credits every goal with a
    prediction in range.  ``tolerance`` is a number or the name of a column of
    ``preds``.  ``keys`` are extra grouping columns of ``preds`` (parameter
    sweeps).  With ``include_empty``, games with only goals or only predictions
    are kept.
    """
    keys = list(keys)
    tol = F.col(tolerance) if isinstance(tolerance, str) else F.lit(int(tolerance))
    if isinstance(tolerance, str) and tolerance not in keys:
        raise ValueError("a tolerance column must be one of the keys")
    if credit not in ("first", "any"):
        raise ValueError("credit is 'first' or 'any'")
    if include_empty and keys:
        raise ValueError("include_empty works on one parameter setting at a time")
    official = goals.groupBy("game_id").agg(F.sort_array(F.collect_list(F.struct("g", "rank"))).alias("_goals"))
    near = F.filter("_goals", lambda x: F.abs(x["g"] - F.col("p")) <= tol)
    found = F.transform(near, lambda x: x["rank"])
    games = (
        preds.select(*keys, "game_id", F.col(time_col).alias("p"))
        .join(official, "game_id", "full" if include_empty else "inner")
        .withColumn("_found", F.slice(found, 1, 1) if credit == "first" else found)
        .groupBy(*keys, "game_id")
        .agg(
            F.sort_array(F.collect_list("p")).alias("predicted_goal_times"),
            F.coalesce(F.transform(F.any_value("_goals"), lambda x: x["g"]), F.array().cast("array<bigint>")).alias("actual_goal_times"),
            F.avg((F.size("_found") > 0).cast("double")).alias("_near"),
            F.size(F.array_distinct(F.flatten(F.collect_list("_found")))).alias("_credited"),
        )
    )
    predicted, actual = F.size("predicted_goal_times"), F.size("actual_goal_times")
    return games.select(
        *keys, "game_id", "predicted_goal_times", "actual_goal_times",
        F.when(predicted > 0, F.coalesce("_near", F.lit(0.0))).alias("precision"),
        F.when(actual > 0, F.col("_credited") / actual).alias("recall"),
    )


def summarize(scores: DataFrame, keys: Iterable[str] = ()) -> DataFrame:
    """Unweighted mean precision and recall over scored games."""
    aggs = [
        F.count(F.lit(1)).alias("games_scored"),
        F.avg("precision").alias("mean_precision"),
        F.avg("recall").alias("mean_recall"),
    ]
    keys = list(keys)
    return scores.groupBy(*keys).agg(*aggs) if keys else scores.agg(*aggs)


def summarize_grid(scores: DataFrame, grid: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Summaries for every parameter combination of ``grid``; 0 games and null means where none scored."""
    keys = list(keys)
    s = summarize(scores, keys)
    return grid.join(s, keys, "left").withColumn("games_scored", F.coalesce("games_scored", F.lit(0)).cast("bigint"))


def goal_report(goals: DataFrame, predictions: Mapping[str, DataFrame], tolerance: int = 180) -> DataFrame:
    """Each official goal with the nearest prediction of every source and its delay.

    The earlier of two equally near predictions counts; without one within
    ``tolerance`` seconds both columns are null.
    """
    out = goals.select("game_id", "event_index", F.col("g").alias("goal_time"))
    for source, preds in predictions.items():
        times = preds.groupBy("game_id").agg(F.collect_list("goal_time").alias("_p"))
        away = lambda p: F.abs(p - F.col("goal_time"))
        near = F.filter("_p", lambda p: away(p) <= tolerance)
        best = F.array_min(F.transform(near, lambda p: F.struct(away(p).alias("away"), p.alias("p"))))["p"]
        out = out.join(times, "game_id", "left").withColumn(f"{source}_prediction", best)
        out = out.withColumn(f"{source}_delay", F.col(f"{source}_prediction") - F.col("goal_time")).drop("_p")
    return out


def confirm_predictions(preds: DataFrame, goals: DataFrame, tolerance: int = 180) -> DataFrame:
    """Each predicted time with the nearest official goal within ``tolerance`` seconds, the earlier of two equally near; null marks a false alarm."""
    official = goals.groupBy("game_id").agg(F.collect_list("g").alias("_goals"))
    away = lambda g: F.abs(g - F.col("goal_time"))
    near = F.transform(F.filter("_goals", lambda g: away(g) <= tolerance), lambda g: F.struct(away(g).alias("away"), g.alias("g")))
    return preds.join(official, "game_id", "left").select("game_id", "goal_time", F.array_min(near)["g"].alias("official_time"))


def cross_validate(scores: DataFrame, seasons: DataFrame, settings: list[tuple], schema: str) -> DataFrame:
    """Each season scored with the setting that does best on all other seasons' games.

    ``scores`` holds a row per game and setting, ``settings`` the values of the
    columns that ``schema`` names.  Best is the greatest F1 of mean precision and
    mean recall; among equals the smallest setting wins.
    """
    keys = [c.split()[0] for c in schema.split(",")]
    own = scores.groupBy(F.substring("game_id", 1, 4).alias("season"), *keys).agg(
        F.count(F.lit(1)).alias("n"), F.sum("precision").alias("p"), F.sum("recall").alias("r"))
    grid = F.array(*[F.struct(*[F.lit(v) for v in row]).cast(f"struct<{schema.replace(' ', ':')}>".replace(",:", ",")) for row in settings])
    own = seasons.select("season", F.explode(grid).alias("_s")).select("season", "_s.*").join(own, ["season", *keys], "left").fillna(0, ["n", "p", "r"])
    n, p, r = (F.sum(c).over(Window.partitionBy(*keys)) - F.col(c) for c in "npr")
    f1 = F.when(F.col("_n") > 0, F.try_divide(2 * F.col("_p") * F.col("_r"), F.col("_n") * (F.col("_p") + F.col("_r"))))
    rated = own.select("*", n.alias("_n"), p.alias("_p"), r.alias("_r")).withColumn("f1", F.coalesce(f1, F.lit(0.0)))
    by_season = Window.partitionBy("season")
    best = rated.withColumn("top", F.max("f1").over(by_season)).where("f1 >= top - 1e-9")
    best = best.withColumn("k", F.row_number().over(by_season.orderBy(*keys))).where("k = 1")
    return best.select("season", *keys, F.col("n").alias("games_scored"), F.try_divide("p", "n").alias("mean_precision"),
                       F.try_divide("r", "n").alias("mean_recall"))
