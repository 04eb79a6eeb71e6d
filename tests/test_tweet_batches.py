"""Tweet posts made batch by batch equal those made at once."""

from pyspark.sql import functions as F

from burstline.operators import tweets

# Made-up tweets for the test: (tweet, game, text, goal, penalty, batch).
ROWS = [(1, "b", "x", 0, 1, 0), (1, "a", "y", 1, 0, 1), (2, "a", None, 0, 0, 0), (2, "a", "z", 0, 1, 1), (3, "c", "w", 0, 0, 1)]


def test_posts_merge_over_batches(spark):
    rows = spark.createDataFrame(ROWS, "tweet_id long, game_id string, body string, recent_goal int, recent_penalty int, batch int").select(
        "*", F.timestamp_seconds(F.col("tweet_id") * 1000).alias("created_utc"), F.lit("H").alias("home_team_name"), F.lit("A").alias("away_team_name"))
    parts = [tweets.to_post_layout(rows.where(F.col("batch") == b)) for b in (0, 1)]
    assert sorted(map(str, tweets.merge_posts(parts[0].union(parts[1])).collect())) == sorted(map(str, tweets.to_post_layout(rows).collect()))
