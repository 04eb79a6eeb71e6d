"""The stages of the detection chain over one data folder, built once per job.

Each stage is a lazy DataFrame, memoised so that a job referring to a stage
twice plans it once (Spark then reuses the identical exchanges).
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burstline.config import GOAL_WORDS, PENALTY_WORDS, DetectorConfig, ScoreConfig
from burstline.operators import detect, evaluate, forum, games, tweets
from burstline.schemas import POST_COLUMNS
from burstline.sources.readers import RawTables

LEXICONS = {"goal": GOAL_WORDS, "penalty": PENALTY_WORDS}
SOURCES = ("forum", "twitter")


class Chain:
    """Stages from raw dumps to scores.  ``fmt`` is the raw dumps' format (parquet or json)."""

    def __init__(self, spark: SparkSession, data_dir: str, fmt: str = "parquet",
                 detector: DetectorConfig | None = None, score: ScoreConfig | None = None):
        self.spark = spark
        self.raw = RawTables(spark, data_dir, fmt)
        self.detector = detector or DetectorConfig()
        self.score = score or ScoreConfig()
        self._memo: dict = {}

    def _m(self, key, build):
        if key not in self._memo:
            self._memo[key] = build()
        return self._memo[key]

    # games and plays
    @cached_property
    def games(self) -> DataFrame:
        return games.games_from_linescores(self.raw.linescores())

    @cached_property
    def plays(self) -> DataFrame:
        return games.plays_from_livefeeds(self.raw.livefeeds())

    @cached_property
    def goals(self) -> DataFrame:
        return evaluate.goal_events(self.plays)

    @cached_property
    def goal_lists(self) -> DataFrame:
        return games.goal_lists(self.plays)

    # forum
    @cached_property
    def channel_comments(self) -> DataFrame:
        return forum.channel_rows(self.raw.comments(), self.raw.channels())

    @cached_property
    def channel_submissions(self) -> DataFrame:
        return forum.channel_rows(self.raw.submissions(), self.raw.channels())

    @cached_property
    def threads(self) -> DataFrame:
        return forum.game_threads(self.raw.submissions(), self.raw.channels())

    @cached_property
    def matched_comments(self) -> DataFrame:
        comments = forum.filter_channels(self.raw.comments(), self.raw.channels())
        return forum.comments_in_games(comments, self.threads, self.raw.channels(), self.raw.teams(), self.games)

    @cached_property
    def forum_posts(self) -> DataFrame:
        return forum.forum_posts(self.matched_comments, self.plays)

    # tweets
    @cached_property
    def tweets_in_games(self) -> DataFrame:
        return tweets.tweets_in_games(self.raw.tweets(), self.games)

    @cached_property
    def tweet_posts(self) -> DataFrame:
        return tweets.tweet_posts(self.tweets_in_games, self.plays)

    @cached_property
    def all_posts(self) -> DataFrame:
        return self.forum_posts.select(*POST_COLUMNS).unionByName(self.tweet_posts.select(*POST_COLUMNS))

    def use(self, stage: str, df: DataFrame, source: str | None = None) -> None:
        """Replace a stage by a given DataFrame, e.g. a table written by an earlier run."""
        if stage == "posts":
            self._memo[("posts", source or "forum")] = df
        else:
            self.__dict__[stage] = df

    def posts(self, source: str = "forum") -> DataFrame:
        if ("posts", source) in self._memo:
            return self._memo[("posts", source)]
        if source == "forum":
            return self.forum_posts
        if source == "twitter":
            return self.tweet_posts
        raise ValueError(f"unknown source {source!r}")

    # detection
    def seconds(self, source: str = "forum") -> DataFrame:
        return self._m(("seconds", source), lambda: detect.post_seconds(
            self.posts(source), LEXICONS | {"goal": self.detector.lexicon}))

    def bursts(self, source: str = "forum") -> DataFrame:
        return self._m(("bursts", source), lambda: detect.burst_windows(self.seconds(source), self.detector))

    def burst_posts(self, source: str = "forum") -> DataFrame:
        return self._m(("burst_posts", source),
                       lambda: detect.burst_posts(self.posts(source), self.bursts(source), self.detector))

    def votes(self, source: str = "forum", sizes=None, lexicon: str = "goal") -> DataFrame:
        sizes = tuple(sizes or (self.detector.classify_size,))
        return self._m(("votes", source, sizes, lexicon), lambda: detect.vote(
            self.seconds(source), f"hits_{lexicon}", sizes, self.detector))

    def candidates(self, source: str = "forum", lexicon: str = "goal", size: int | None = None) -> DataFrame:
        size = size or self.detector.classify_size
        return detect.candidate_events(self.votes(source, (size,), lexicon), self.detector.threshold)

    def predictions(self, source: str = "forum", keep_last: bool | None = None, lexicon: str = "goal",
                    out: str = "goal_time") -> DataFrame:
        keep = self.detector.keep_last if keep_last is None else keep_last
        return detect.cluster_predictions(self.candidates(source, lexicon), self.detector.gap, keep, out=out)

    def scores(self, source: str = "forum", credit: str | None = None, include_empty: bool | None = None) -> DataFrame:
        cfg = self.score
        return evaluate.score_predictions(
            self.predictions(source), self.goals, cfg.tolerance, credit or cfg.credit,
            cfg.include_empty if include_empty is None else include_empty,
        )

    def summary(self, source: str = "forum") -> DataFrame:
        return evaluate.summarize(self.scores(source))

    def source_summaries(self) -> DataFrame:
        parts = [self.summary(s).select(F.lit(s).alias("source"), "*") for s in SOURCES]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out
