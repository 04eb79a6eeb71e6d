"""Named jobs over one data folder.  Each takes ``(spark, data_dir)`` and returns a DataFrame.

The data folder holds the raw dumps as ``<name>.parquet``: comments,
submissions, tweets, linescores, livefeeds, teams and channels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burstline.config import WINDOW_SIZES, DetectorConfig
from burstline.functions.timefn import epoch_text_seconds
from burstline.operators import channel_events, detect, evaluate, forum, games, timeline, tweets
from burstline.plans.chain import SOURCES, Chain
from burstline.plans.maintained import GameTables, changed_games
from burstline.schemas import COMMENT_FIELDS, COMMENTS
from burstline.sources.keyed_table import KeyedTable
from burstline.sources.scratch import fresh_dir, stored
from burstline.sources.sinks import clustered, routed, written

# Comments crawled from this time on (epoch seconds) form the second dump of ``late_dump_refresh``.
LATE_CRAWL = 1625097600



def _table(df: DataFrame, name: str, keys: tuple[str, ...] = (), out_dir: str | None = None) -> DataFrame:
    """A job's table as written to ``out_dir``, where a rerun replaces what it writes, or to a fresh folder."""
    return written(df, out_dir or fresh_dir(df.sparkSession, name), keys)


# games and plays


def games_from_linescores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Games with teams and UTC start and end of play, one per game id."""
    return Chain(spark, data_dir).games


def plays_from_livefeeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per official play, flagged as scoring or penalty."""
    return Chain(spark, data_dir).plays


def team_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    return games.team_directory(Chain(spark, data_dir).raw.teams())


def regular_season_games(spark: SparkSession, data_dir: str) -> DataFrame:
    return games.filter_season_type(Chain(spark, data_dir).games, "02")


def landed_game_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return games.landed_game_ids(Chain(spark, data_dir).raw.linescores())


def livefeed_fetch_list(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Chain(spark, data_dir)
    return games.livefeed_fetch_list(spark, c.raw.linescores(), c.raw.livefeeds(), (2020, 2021))


def linescore_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return games.linescore_audit(Chain(spark, data_dir).raw.linescores())


def goal_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return Chain(spark, data_dir).goal_lists


def tweet_search_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Chain(spark, data_dir)
    return games.tweet_search_plan(c.games, c.raw.teams())


def pending_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Chain(spark, data_dir)
    return games.pending_searches(games.tweet_search_plan(c.games, c.raw.teams()), c.raw.tweets())


# forum


def channel_comments(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Followed-channel comments, written by year."""
    return _table(Chain(spark, data_dir).channel_comments, "channel-comments", ("year",), out_dir)


def channel_submissions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Followed-channel posts, written by year."""
    return _table(Chain(spark, data_dir).channel_submissions, "channel-submissions", ("year",), out_dir)


def game_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    return Chain(spark, data_dir).threads


def thread_flair_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Game threads missed for their flair alone, in the dump and the archive, to maintain the flair lists."""
    raw = Chain(spark, data_dir).raw
    return forum.flair_rejections(raw.submissions().unionByName(raw.archive_submissions()), raw.channels())


def thread_comments(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Comments with the game thread they were posted in, written."""
    c = Chain(spark, data_dir)
    return _table(forum.thread_comments(c.channel_comments.select(*COMMENT_FIELDS), c.threads), "thread-comments", (), out_dir)


def comments_in_games(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Comments matched to games, written by day and game name."""
    return _table(Chain(spark, data_dir).matched_comments, "comments-in-games", ("date", "gname"), out_dir)


def forum_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return Chain(spark, data_dir).forum_posts


def comment_validation(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Comments that the game jobs can't read, a row a fault; they and the sound ones are written to tables of their own."""
    _, bad = routed(Chain(spark, data_dir).raw.comments(), forum.comment_faults(), out_dir or fresh_dir(spark, "comments"))
    return bad.select("id", "link_id", "created_utc", F.explode("reasons").alias("reason"))


def threads_per_game(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Chain(spark, data_dir)
    return forum.threads_per_game(c.threads, c.raw.channels(), c.raw.teams(), c.games)


def unmatched_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Chain(spark, data_dir)
    return forum.unmatched_threads(c.threads, c.raw.channels(), c.raw.teams(), c.games)


def thread_comment_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments that live game threads report against those in the dump, to find games with missing data."""
    c = Chain(spark, data_dir)
    return forum.thread_comment_gaps(c.threads, c.raw.submissions(), c.raw.comments())


def recovered_game_posts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Posts of team channels during games that no live game thread holds, written by game."""
    c = Chain(spark, data_dir)
    comments = forum.filter_channels(forum.latest_crawls(c.raw.comments()), c.raw.channels())
    posts = forum.recovered_posts(comments, c.matched_comments, c.raw.channels(), c.raw.teams(), c.games, c.plays)
    return _table(posts, "recovered-posts", ("game_id",), out_dir)


def comment_table(spark: SparkSession, path: str) -> KeyedTable:
    """The stored comment table: the latest crawl of every comment id."""
    return KeyedTable(spark, path, COMMENTS, "id", forum.latest_crawls)


def comment_upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The comment table after merging the dump into it."""
    table = comment_table(spark, out_dir or fresh_dir(spark, "comment-table"))
    table.add(Chain(spark, data_dir).raw.comments())
    return table.read()


def late_dump_refresh(spark: SparkSession, data_dir: str, cutoff: int = LATE_CRAWL, out_dir: str | None = None) -> DataFrame:
    """Games whose posts grow with the comments crawled from ``cutoff`` on, with their predictions before and after.

    The earlier crawls are stored first; the later ones are then added, which reworks only the games they touch.
    """
    c = Chain(spark, data_dir)
    tables = GameTables(c, out_dir or fresh_dir(spark, "game-tables"), c.detector)
    late = F.coalesce(F.col("retrieved_on") >= cutoff, F.lit(True))
    tables.add(c.raw.comments().where(~late), 1)
    before = stored(tables.overview(), "overview")
    tables.add(c.raw.comments().where(late), 2)
    return changed_games(before, tables.overview())


# tweets


def tweets_in_games(spark: SparkSession, data_dir: str) -> DataFrame:
    return Chain(spark, data_dir).tweets_in_games


def tweet_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return Chain(spark, data_dir).tweet_posts


def all_posts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Forum and tweet posts in one table, written by game."""
    return _table(Chain(spark, data_dir).all_posts, "all-posts", ("game_id",), out_dir)


def tweet_validation(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Tweets that the tweet jobs can't place, a row a fault; they and the sound ones are written to tables of their own."""
    c = Chain(spark, data_dir)
    _, bad = routed(tweets.with_file_game(c.raw.tweets(), c.games), tweets.tweet_faults(), out_dir or fresh_dir(spark, "tweets"))
    return bad.select("id", "source_file", F.explode("reasons").alias("reason"))


def _keyword_matches(c: Chain) -> DataFrame:
    plan = games.tweet_search_plan(c.games, c.raw.teams())
    return tweets.keyword_matches(c.raw.tweets(), plan, c.games, c.raw.teams())


def keyword_matched_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    return tweets.keyword_matched_tweets(_keyword_matches(Chain(spark, data_dir)))


def archive_tweet_posts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Tweet posts found by team phrases alone, written."""
    c = Chain(spark, data_dir)
    matched = tweets.keyword_matched_tweets(_keyword_matches(c))
    return _table(tweets.archive_tweet_posts(matched, c.raw.tweets(), c.games, c.plays), "archive-tweet-posts", (), out_dir)


# detection


def windowed_posts(spark: SparkSession, data_dir: str, source: str = "forum", out_dir: str | None = None) -> DataFrame:
    """Every post once per window that contains it, written by game.

    Posts are moved to their game's tasks before they are repeated, each once instead of once a window.
    """
    cfg = DetectorConfig()
    posts = clustered(Chain(spark, data_dir).posts(source), ("game_id",))
    return written(detect.windowed_posts(posts, cfg.size, cfg.step), out_dir or fresh_dir(spark, "windowed-posts"), ("game_id",), cluster=False)


def burst_windows(spark: SparkSession, data_dir: str, source: str = "forum") -> DataFrame:
    return Chain(spark, data_dir).bursts(source)


def burst_posts(spark: SparkSession, data_dir: str, source: str = "forum") -> DataFrame:
    return Chain(spark, data_dir).burst_posts(source)


def candidate_events(spark: SparkSession, data_dir: str, source: str = "forum") -> DataFrame:
    return Chain(spark, data_dir).candidates(source)


def goal_predictions(spark: SparkSession, data_dir: str, source: str = "forum") -> DataFrame:
    return Chain(spark, data_dir).predictions(source)


def goal_predictions_keep_last(spark: SparkSession, data_dir: str, source: str = "forum") -> DataFrame:
    return Chain(spark, data_dir).predictions(source, keep_last=True)


def penalty_predictions(spark: SparkSession, data_dir: str, source: str = "forum") -> DataFrame:
    return Chain(spark, data_dir).predictions(source, lexicon="penalty", out="penalty_time")


def prediction_scores(spark: SparkSession, data_dir: str, source: str = "forum") -> DataFrame:
    return Chain(spark, data_dir).scores(source)


def prediction_scores_any_credit(spark: SparkSession, data_dir: str, source: str = "forum") -> DataFrame:
    return Chain(spark, data_dir).scores(source, credit="any")


def prediction_scores_with_empty_games(spark: SparkSession, data_dir: str, source: str = "forum") -> DataFrame:
    return Chain(spark, data_dir).scores(source, include_empty=True)


def detection_summary(spark: SparkSession, data_dir: str, source: str = "forum") -> DataFrame:
    return Chain(spark, data_dir).summary(source)


def scores_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return Chain(spark, data_dir).source_summaries()


def penalty_prediction_scores(spark: SparkSession, data_dir: str, source: str = "forum") -> DataFrame:
    """Predicted penalty times scored against official penalties, as goals are; written to the shared folder."""
    c = Chain(spark, data_dir)
    scores = evaluate.score_predictions(
        c.predictions(source, lexicon="penalty", out="penalty_time"), evaluate.goal_events(c.plays, "Penalty"),
        c.score.tolerance, time_col="penalty_time")
    return stored(scores.withColumnsRenamed(
        {f"{x}_goal_times": f"{x}_penalty_times" for x in ("predicted", "actual")}), "penalty-scores")


def goal_detection_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every official goal, whether forum posts and tweets revealed it, and how far off they were."""
    c = Chain(spark, data_dir)
    return evaluate.goal_report(c.goals, {s: c.predictions(s) for s in SOURCES}, c.score.tolerance)


def goal_detection_delay(spark: SparkSession, data_dir: str, tolerance: int = 180) -> DataFrame:
    """How soon after each official goal a live system would have pointed to it, by the order in which comments arrived."""
    c = Chain(spark, data_dir)
    matched = forum.match_comments(forum.filter_channels(c.raw.comments(), c.raw.channels()), c.threads, c.raw.channels(), c.raw.teams(), c.games)
    goals = c.plays.where("event_name = 'Goal' and event_datetime is not null").select(
        "game_id", "event_index", F.unix_seconds("event_datetime").alias("goal_time"))
    return detect.first_detections(forum.collapse_league_repeats(matched, ["retrieved_on"]), goals, c.detector, tolerance)


def channel_event_detection(spark: SparkSession, data_dir: str, stopwords: tuple[str, ...] = (), out_dir: str | None = None) -> DataFrame:
    """Events in any followed channel at any time, each with its most telling words, written."""
    c = Chain(spark, data_dir)
    rows = forum.filter_channels(forum.latest_crawls(c.raw.comments()), c.raw.channels())
    comments = stored(rows.select("subreddit", epoch_text_seconds("created_utc").alias("t"), "body").where("t is not null"), "comments")
    return _table(channel_events.channel_events(comments, c.detector, stopwords=stopwords), "channel-event-table", (), out_dir)


def detector_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each season scored with the window size and threshold that do best on the other seasons."""
    c = Chain(spark, data_dir)
    thresholds = (0.1, 0.2, 0.3)
    seasons = c.games.select(F.substring("game_id", 1, 4).alias("season")).distinct()
    return evaluate.cross_validate(_sweep_scores(c, WINDOW_SIZES, thresholds, (c.score.tolerance,)), seasons,
                                   [(z, r) for z in WINDOW_SIZES for r in thresholds], "window_size int,threshold double")


SWEEP_KEYS = ("window_size", "threshold", "tolerance")


def _sweep_scores(c: Chain, sizes, thresholds, tolerances) -> DataFrame:
    """Scores per game for every (window size, threshold, tolerance) in one plan.

    Parameters become columns through generators over literal arrays, so the
    burst table is built once and each setting is a grouping key.
    """
    votes = c.votes("forum", tuple(sizes))
    cand = votes.select("*", F.explode(F.array(*[F.lit(float(r)) for r in thresholds])).alias("threshold"))
    cand = cand.where(F.col("share") > F.col("threshold"))
    preds = detect.cluster_predictions(cand, c.detector.gap, c.detector.keep_last, keys=("window_size", "threshold"))
    preds = preds.select("*", F.explode(F.array(*[F.lit(int(d)) for d in tolerances])).alias("tolerance"))
    return evaluate.score_predictions(preds, c.goals, "tolerance", keys=SWEEP_KEYS)


def _sweep(c: Chain, sizes, thresholds, tolerances) -> DataFrame:
    """Summaries for every setting, also those under which no game is scored."""
    scores = _sweep_scores(c, sizes, thresholds, tolerances)
    grid = c.spark.createDataFrame(
        [(int(z), float(r), int(d)) for z in sizes for r in thresholds for d in tolerances],
        "window_size int, threshold double, tolerance int",
    )
    return evaluate.summarize_grid(scores, F.broadcast(grid), SWEEP_KEYS)


def window_size_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Chain(spark, data_dir)
    out = _sweep(c, WINDOW_SIZES, (c.detector.threshold,), (c.score.tolerance,))
    return out.select("window_size", "games_scored", "mean_precision", "mean_recall")


def detector_parameter_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Chain(spark, data_dir)
    return _sweep(c, WINDOW_SIZES, (0.1, 0.2, 0.3), (30, 60, 180)).select(
        "window_size", "threshold", "tolerance", "games_scored", "mean_precision", "mean_recall"
    )


# text and word lists


def _posts_and_bursts(c: Chain, source: str) -> tuple[DataFrame, DataFrame]:
    """The posts' texts and the bursts, both written, for jobs that read them several times."""
    posts = stored(c.posts(source).select("game_id", "created_utc", "body"), "posts")
    c.use("posts", posts, source)
    return posts, stored(c.bursts(source), "bursts")


# timelines and summaries


def truth_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeline.truth_timeline(Chain(spark, data_dir).plays)


def activity_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Chain(spark, data_dir)
    return timeline.activity_timeline(c.all_posts, c.predictions("forum"))


def timeline_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Chain(spark, data_dir)
    act = timeline.activity_timeline(c.all_posts, c.predictions("forum"))
    return timeline.timeline_comparison(act, timeline.truth_timeline(c.plays))


def activity_histogram(spark: SparkSession, data_dir: str, source: str = "forum") -> DataFrame:
    return timeline.activity_histogram(Chain(spark, data_dir).posts(source), 30)


def play_reaction_curve(spark: SparkSession, data_dir: str, before: int = 60, after: int = 180) -> DataFrame:
    """Posting second by second around each kind of play, to set label horizons and match tolerances."""
    c = Chain(spark, data_dir)
    return timeline.play_reactions(c.all_posts, c.plays, before, after)


def activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeline.activity_summary(Chain(spark, data_dir).all_posts)


def activity_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeline.activity_by_source(Chain(spark, data_dir).all_posts)


def game_post_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Chain(spark, data_dir)
    return timeline.game_post_volume(c.games, c.forum_posts, c.tweet_posts, c.plays)


# estimates at full scale


def approx_distinct_authors_per_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct authors per followed channel (1% relative standard error)."""
    cc = Chain(spark, data_dir).channel_comments
    author = F.when(F.col("author") != "[deleted]", F.col("author"))
    return cc.groupBy("subreddit").agg(F.approx_count_distinct(author, 0.01).cast("double").alias("authors_estimate"))


def approx_minute_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-game percentiles of posts per minute, zero minutes included (rank error 1e-4 * n)."""
    c = Chain(spark, data_dir)
    act = timeline.activity_timeline(c.all_posts, c.predictions("forum"))
    q = F.percentile_approx("count", F.array(F.lit(0.5), F.lit(0.9), F.lit(0.99)), 10000)
    return act.groupBy("game_id").agg(q.alias("_q")).select(
        "game_id", *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(("p50", "p90", "p99"))]
    )


# end-to-end jobs


def forum_goal_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole forum chain with every stage written under the session's checkpoint folder."""
    from burstline.plans.pipelines import forum_goal_detection as run

    return run(spark, data_dir)


def tweet_goal_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole tweet chain with every stage written under the session's checkpoint folder."""
    from burstline.plans.pipelines import tweet_goal_detection as run

    return run(spark, data_dir)


# learned models and word-list growth


def goal_post_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each forum post's probability of following a goal, from a model trained on other games."""
    from burstline.operators.learn import goal_post_classifier as fit

    return fit(Chain(spark, data_dir).forum_posts)


def lexicon_bootstrap(spark: SparkSession, data_dir: str, per_round: int = 5) -> DataFrame:
    """Grow the goal word list in rounds while detection scores improve; one row per round."""
    from burstline.plans.bootstrap import grow_lexicon

    return grow_lexicon(spark, data_dir, per_round)
