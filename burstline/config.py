"""Parameters, preset word lists and the location of a job's working tables."""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

# Default goal word list used by the burst vote.
GOAL_WORDS = ("goal", "score", "lead", "net", "assist", "play", "pass", "good", "go", "lol", "one")

# Word list for penalty detection.
PENALTY_WORDS = ("penalty", "penalties")

# Sub-window sizes (seconds) tried in order by the burst detector.
WINDOW_SIZES = (6, 10, 20, 30, 60)

# Home-side names of all-star exhibition games, which are not matched to posts.
EXHIBITION_SIDES = ("Team Atlantic", "Team Central", "Team Pacific")

# Zone abbreviations of scraped tweet times and their offsets from UTC in hours.
ZONE_OFFSETS = {"PDT": -7, "PST": -8}

# Zone whose calendar decides a forum thread's game day and a post's date.
DAY_ZONE = "America/Los_Angeles"

# Season-type codes inside a game id (characters 5-6): preseason, regular,
# playoff, all-star; and the range of game numbers tried per type.
SEASON_TYPES = ("01", "02", "03", "04")
GAME_NUMBERS = (1, 1271)


@dataclass(frozen=True)
class DetectorConfig:
    """Settings of burst detection, the word vote and clustering.

    size/step: outer hopping window and its step, in seconds.
    sizes: sub-window sizes tried in order; the first passing one is kept.
    rate/ratio: a window passes when L + R >= z * rate and L < R * ratio.
    buffer: a post votes when |t - mid_window| < buffer.
    classify_size: only bursts of this size are voted on.
    threshold: a midpoint is a candidate when its hit share is above this.
    gap: neighbouring candidates closer than this are merged.
    keep_last: keep a game's final lone candidate.
    """

    size: int = 60
    step: int = 1
    sizes: tuple[int, ...] = WINDOW_SIZES
    rate: float = 1.0
    ratio: float = 1.0
    buffer: int = 1
    classify_size: int = 60
    threshold: float = 0.2
    gap: int = 60
    keep_last: bool = False
    lexicon: tuple[str, ...] = GOAL_WORDS


@dataclass(frozen=True)
class ScoreConfig:
    """Settings of prediction scoring against official goal times."""

    tolerance: int = 180
    credit: str = "first"
    include_empty: bool = False


@dataclass(frozen=True)
class LabelConfig:
    """How posts are labelled with recent plays."""

    horizon: int = 60
    how: str = "inner"
    by_flags: bool = False


FORUM_LABELS = LabelConfig(horizon=60, how="inner", by_flags=False)
TWEET_LABELS = LabelConfig(horizon=30, how="left", by_flags=True)


@dataclass(frozen=True)
class Defaults:
    detector: DetectorConfig = field(default_factory=DetectorConfig)
    score: ScoreConfig = field(default_factory=ScoreConfig)


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and written stage tables.

    It comes from the session's ``spark.checkpoint.dir``.  A session without
    that setting gets a folder on its default Hadoop filesystem, which all
    executors of a cluster reach; a local session's default filesystem is the
    local disk.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        path = spark._jvm.org.apache.hadoop.fs.Path("/tmp/burstline")
        root = str(path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path))
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """Folder for the tables a named job writes, under the checkpoint root."""
    return os.path.join(checkpoint_root(spark), "burstline", name)
