"""Tweet jobs: convert local times to UTC, clip to games, label and deduplicate.

A tweet search covers several days around one game, so the same tweet can land
under two games; labelled posts keep one row per tweet id.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from burstline.config import DAY_ZONE, TWEET_LABELS, ZONE_OFFSETS
from burstline.functions.text import matchup
from burstline.functions.timefn import local_to_utc, zone_date
from burstline.operators.forum import label_recent
from burstline.operators.joins import sized_broadcast
from burstline.schemas import POST_COLUMNS

TWEET_GAME_COLUMNS = (
    "id", "username", "tweet", "language", "source_file", "created_utc",
    "game_id", "home_team_name", "away_team_name", "start_time", "end_time",
)


def file_game_id(col: Column | str = "source_file") -> Column:
    """The game id in a landing file name: after the last ``_``, up to the next ``.``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.substring_index(F.substring_index(c, "_", -1), ".", 1)


def zone_of(created_at: Column | str = "created_at") -> Column:
    """Zone letters at characters 21-23 of the local time text."""
    c = F.col(created_at) if isinstance(created_at, str) else created_at
    return F.substring(c, 21, 3)


def zone_offset(zone: Column, offsets: Mapping[str, int] = ZONE_OFFSETS) -> Column:
    """UTC offset in hours of a zone abbreviation; null for unknown zones."""
    pairs = []
    for k, v in offsets.items():
        pairs += [F.lit(k), F.lit(int(v))]
    return F.try_element_at(F.create_map(*pairs), zone)


def tweets_utc(tweets: DataFrame, offsets: Mapping[str, int] = ZONE_OFFSETS) -> DataFrame:
    """Tweets with ``created_utc`` from their local date, time and zone; unknown zones are dropped."""
    off = zone_offset(zone_of(), offsets)
    return tweets.withColumn("_offset", off).where(F.col("_offset").isNotNull()).withColumn(
        "created_utc", local_to_utc(F.col("date"), F.col("time"), F.col("_offset"))
    ).drop("_offset")


def tweets_in_games(tweets: DataFrame, games: DataFrame, offsets: Mapping[str, int] = ZONE_OFFSETS) -> DataFrame:
    """Tweets posted while the game named by their landing file was played, both ends included."""
    t = tweets_utc(tweets.withColumn("game_id", file_game_id()), offsets)
    g = sized_broadcast(games.select("game_id", "home_team_name", "away_team_name", "start_time", "end_time"))
    j = t.join(g, ["game_id"]).where(F.col("created_utc").between(F.col("start_time"), F.col("end_time")))
    return j.select(*TWEET_GAME_COLUMNS)


def to_post_layout(df: DataFrame, zone: str = DAY_ZONE) -> DataFrame:
    """One post per tweet id: attributes of its row with the smallest game id, flags OR-ed."""
    first = F.min(F.struct("game_id", "body", "created_utc", "home_team_name", "away_team_name")).alias("f")
    per_id = df.groupBy("tweet_id").agg(
        first,
        F.max("recent_goal").alias("recent_goal"),
        F.max("recent_penalty").alias("recent_penalty"),
    )
    return per_id.select(
        F.col("f.game_id").alias("game_id"),
        F.col("f.body").alias("body"),
        F.col("f.created_utc").alias("created_utc"),
        F.col("f.home_team_name").alias("home_team_name"),
        F.col("f.away_team_name").alias("away_team_name"),
        F.lit("twitter").alias("subreddit"),
        F.col("tweet_id").cast("string").alias("comment_id"),
        "recent_goal",
        "recent_penalty",
        matchup(F.col("f.away_team_name"), F.col("f.home_team_name")).alias("gname"),
        zone_date(F.col("f.created_utc"), zone).alias("date"),
    ).select(*POST_COLUMNS)


def merge_posts(posts: DataFrame) -> DataFrame:
    """One post per tweet id from posts that ``to_post_layout`` made of parts of the rows, as it makes of all of them."""
    flags = ("comment_id", "recent_goal", "recent_penalty")
    order = ("game_id", "body", "created_utc", "home_team_name", "away_team_name")
    first = F.struct(*order, *(c for c in POST_COLUMNS if c not in (*order, *flags)))
    merged = posts.groupBy("comment_id").agg(F.min(first).alias("f"), *(F.max(c).alias(c) for c in flags[1:]))
    return merged.select("f.*", *flags).select(*POST_COLUMNS)


def tweet_posts(in_games: DataFrame, plays: DataFrame, language: str = "en", zone: str = DAY_ZONE) -> DataFrame:
    """English in-game tweets labelled by scoring and penalty plays in the 30 s before them."""
    en = in_games.where(F.col("language") == language).select(
        F.col("id").alias("tweet_id"), "game_id", F.col("tweet").alias("body"), "created_utc",
        "home_team_name", "away_team_name",
    )
    return to_post_layout(label_recent(en, plays, TWEET_LABELS), zone)


def with_file_game(tweets: DataFrame, games: DataFrame) -> DataFrame:
    """Tweets with ``_known``: the game that their landing file names, null if there is none."""
    known = games.select(F.col("game_id").alias("_known")).distinct()
    return tweets.join(known, file_game_id() == F.col("_known"), "left")


def tweet_faults(offsets: Mapping[str, int] = ZONE_OFFSETS) -> Column:
    """What keeps a scraped tweet out of the tweet jobs: ``bad_zone``, ``bad_time`` and ``no_game``; reads ``with_file_game``."""
    bad_time = (
        F.try_to_date(F.col("date"), "yyyy-MM-dd").isNull()
        | F.try_to_timestamp(F.concat(F.lit("2000-01-01 "), F.col("time")), F.lit("yyyy-MM-dd HH:mm:ss")).isNull()
    )
    return F.array_compact(F.array(
        F.when(zone_offset(zone_of(), offsets).isNull(), F.lit("bad_zone")),
        F.when(bad_time, F.lit("bad_time")),
        F.when(F.col("_known").isNull(), F.lit("no_game")),
    ))


def word_runs(text: Column, longest: int) -> Column:
    """Every run of up to ``longest`` words of the lower-cased text, with what stands between them.

    A word is a maximal run of letters and digits, so a phrase equals a run exactly if it stands free in the text.
    """
    parts = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"[\p{L}\p{Nd}]+|[^\p{L}\p{Nd}]+"), 0)
    runs = F.transform(F.sequence(F.lit(1), F.lit(longest)), lambda n: F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(parts), F.lit(1))), lambda i: F.array_join(F.slice(parts, i, 2 * n - 1), "")))
    return F.array_distinct(F.flatten(runs))


def keyword_matches(tweets: DataFrame, plan: DataFrame, games: DataFrame, teams: DataFrame, language: str = "en",
                    offsets: Mapping[str, int] = ZONE_OFFSETS) -> DataFrame:
    """English tweets paired with planned games whose team phrases they contain within the search dates.

    Word runs of the tweets meet the phrases of the fixed team table first, so
    only the few that name a team go on to the games searched for it on that
    day; both are equi-joins.  Phrases begin and end with a letter or digit.
    """
    phrases = teams.select(F.col("id").alias("team_id"), F.explode(F.array(F.lower("name"), F.lower("teamName"))).alias("phrase"))
    words = F.size(F.regexp_extract_all("phrase", F.lit(r"[\p{L}\p{Nd}]+"), 0))
    longest = phrases.agg(F.max(words)).first()[0] or 1
    sides = games.select("game_id", F.explode(F.array("home_team_id", "away_team_id")).alias("team_id"))
    days = (
        plan.select("game_id", F.explode(F.sequence("since", "until")).alias("day"))
        .join(sides, "game_id").join(F.broadcast(phrases), "team_id").select("game_id", "day", "phrase").distinct()
    )
    tw = tweets_utc(tweets.where(F.col("language") == language), offsets).where(F.col("created_utc").isNotNull())
    named = tw.select(
        F.col("id").alias("tweet_id"), "created_utc", F.to_date("created_utc").alias("day"), F.explode(word_runs(F.col("tweet"), longest)).alias("phrase")
    ).join(F.broadcast(phrases.select("phrase").distinct()), "phrase", "left_semi")
    return named.join(days, ["day", "phrase"]).select("game_id", "tweet_id", "created_utc")


def keyword_matched_tweets(matches: DataFrame) -> DataFrame:
    """One row per game and tweet id; a tweet crawled with different times keeps the earliest."""
    return matches.groupBy("game_id", "tweet_id").agg(F.min("created_utc").alias("created_utc"))


def archive_tweet_posts(matched: DataFrame, tweets: DataFrame, games: DataFrame, plays: DataFrame, zone: str = DAY_ZONE) -> DataFrame:
    """Labelled tweet posts from ``keyword_matched_tweets`` that fall inside their game's play time.

    A tweet crawled with several texts keeps the smallest.
    """
    g = games.select("game_id", "home_team_name", "away_team_name", "start_time", "end_time")
    pairs = matched.join(g, ["game_id"]).where(F.col("created_utc").between(F.col("start_time"), F.col("end_time")))
    labelled = label_recent(pairs.withColumn("body", F.lit(None).cast("string")), plays, TWEET_LABELS)
    posts = to_post_layout(labelled, zone).drop("body")
    bodies = tweets.groupBy(F.col("id").cast("string").alias("comment_id")).agg(F.min("tweet").alias("body"))
    return posts.join(bodies, "comment_id").select(*POST_COLUMNS)
