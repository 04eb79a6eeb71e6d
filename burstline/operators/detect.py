"""Burst detection, the word vote and clustering of candidate midpoints.

Posts are first reduced to one row per game and second (a map-side combined
aggregate), so text never enters the detector's shuffles and a game's series
is bounded by the length of the game, however busy it is.  The sub-window test
is a set of range frames over that series, all sharing one window node.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from burstline.config import DetectorConfig
from burstline.functions.text import letter_tokens, lexicon_hit
from burstline.schemas import POST_COLUMNS

DEFAULT = DetectorConfig()


def post_seconds(posts: DataFrame, lexicons: Mapping[str, Iterable[str]] | None = None) -> DataFrame:
    """Posts per game and second, with word-list hits per named lexicon (``hits_<name>``)."""
    lexicons = dict(lexicons or {})
    tokens = letter_tokens(F.col("body"))
    p = posts.select("game_id", F.unix_seconds("created_utc").alias("t"), tokens.alias("_tok")).where(
        F.col("t").isNotNull()
    )
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.sum(lexicon_hit(F.col("_tok"), words)).alias(f"hits_{name}") for name, words in lexicons.items()]
    return p.groupBy("game_id", "t").agg(*aggs)


def windowed_posts(posts: DataFrame, size: int = 60, step: int = 1, align: str = "grid") -> DataFrame:
    """Every post once per hopping window containing it, windows closed at both ends.

    ``align='grid'`` puts starts on multiples of ``step`` with t - size <= s <= t;
    ``align='post'`` anchors them to the post itself: t - size, t - size + step, ...
    up to t.  Both agree at step 1.
    """
    t = F.unix_seconds("created_utc")
    if align == "post":
        lo = t - size
        hi = t
    elif align == "grid":
        lo = F.ceil((t - size) / F.lit(step)) * step
        hi = F.floor(t / F.lit(step)) * step
    else:
        raise ValueError("align is 'grid' or 'post'")
    return posts.select(
        *POST_COLUMNS,
        t.alias("created_unix"),
        F.lit(size).cast("int").alias("window_size"),
        F.lit(step).cast("int").alias("step_size"),
        F.explode(F.sequence(lo.cast("bigint"), hi.cast("bigint"), F.lit(step).cast("bigint"))).alias(
            "in_window_starting_at"
        ),
    )


def _frames(sizes: Iterable[int]) -> list[int]:
    ks = set()
    for z in sizes:
        ks.add(z)
        if z // 2 > 0:
            ks.add(z // 2)
    return sorted(ks)


def _rises(cfg: DetectorConfig) -> list[Column]:
    """For each size, whether activity rises within it, by the counts c<k> of posts in a window's first k seconds."""
    conds = []
    for z in cfg.sizes:
        h = z // 2
        left = F.col(f"c{h}") if h > 0 else F.lit(0)
        right = F.col(f"c{z}") - left
        conds.append(((left + right) >= z * cfg.rate) & (left < right * cfg.ratio))
    return conds


def candidate_starts(seconds: DataFrame, cfg: DetectorConfig, counts: Iterable[str] = ("n",)) -> DataFrame:
    """(game_id, s, counts): every occupied second with its ``counts``, and with zeros the other seconds where a burst may start.

    A window never has more posts than one of its size that begins at its first occupied second, so the
    gap before a second is only searched as far as the longest size that has enough posts from there on.
    """
    by_t = Window.partitionBy("game_id").orderBy("t")
    longest = F.greatest(F.lit(1), *[F.when(F.sum("n").over(by_t.rangeBetween(0, z - 1)) >= z * cfg.rate, z) for z in cfg.sizes])
    with_prev = seconds.select("game_id", "t", *counts, F.lag("t").over(by_t).alias("_prev"), longest.alias("_longest"))
    lo = F.greatest(F.col("t") - F.col("_longest") + 1, F.col("_prev") + 1)
    starts = with_prev.select("game_id", "t", *counts, F.explode(F.sequence(lo, F.col("t"))).alias("s"))
    return starts.select("game_id", "s", *[F.when(F.col("s") == F.col("t"), F.col(c)).otherwise(0).alias(c) for c in counts])


def burst_windows(seconds: DataFrame, cfg: DetectorConfig = DEFAULT) -> DataFrame:
    """Per game and window start, the first sub-window size whose activity rises.

    For size z and h = z // 2: L counts posts in [s, s+h), R in [s+h, s+z).  The
    first z with L + R >= z * rate and L < R * ratio is ``valid_window_size``;
    ``mid_window`` is s + h.  Candidate starts lie in the gap before an occupied
    second from which on some size has enough posts; each is listed once.
    """
    return _bursts(seconds, cfg, {})


def _bursts(seconds: DataFrame, cfg: DetectorConfig, at_middle: Mapping[str, str], sizes: Iterable[int] = ()) -> DataFrame:
    """Burst windows; for the given sizes also sums of columns of ``seconds`` at the midpoint.

    ``at_middle`` maps the name of each sum to its column.  Every occupied second is a
    row of the window node, so the sums are further range frames and need no join.
    """
    counts = list(dict.fromkeys(["n", *at_middle.values()]))
    starts = candidate_starts(seconds, cfg, counts)
    by_s = Window.partitionBy("game_id").orderBy("s")
    cols = {f"c{k}": F.sum("n").over(by_s.rangeBetween(0, k - 1)) for k in _frames(cfg.sizes)}
    reach = cfg.buffer - 1
    for h in sorted({z // 2 for z in sizes}) if at_middle else ():
        middle = by_s.rangeBetween(max(h - reach, 0), min(h + reach, cfg.size))
        cols |= {f"{name}_{h}": F.sum(c).over(middle) for name, c in at_middle.items()}
    w = starts.select("game_id", "s", *[v.alias(k) for k, v in cols.items()])
    conds = _rises(cfg)
    size_col = F.coalesce(*[F.when(c, F.lit(z)) for c, z in zip(conds, cfg.sizes)])
    half_col = F.coalesce(*[F.when(c, F.lit(z // 2)) for c, z in zip(conds, cfg.sizes)])
    out = w.select(
        "game_id",
        F.col("s").alias("window_start"),
        size_col.cast("int").alias("valid_window_size"),
        (F.col("s") + half_col).cast("bigint").alias("mid_window"),
        *[F.coalesce(*[F.when(size_col == z, F.col(f"{name}_{z // 2}")) for z in sizes]).alias(name) for name in at_middle],
    ).where(F.col("valid_window_size").isNotNull())
    if cfg.step > 1:
        out = out.where(F.pmod(F.col("window_start"), F.lit(cfg.step)) == 0)
    return out


def burst_posts(posts: DataFrame, bursts: DataFrame, cfg: DetectorConfig = DEFAULT) -> DataFrame:
    """Every post of each burst's outer window [s, s + size], marking posts at the midpoint.

    The band join runs as an equi-join on (game, time bucket of width size):
    a post meets only the bursts starting in its own bucket or the one before,
    at most ``size`` per bucket, so no game's posts are ever paired with all of
    its bursts.  Bursts, which carry no text, are listed under both buckets that
    they reach.
    """
    b = cfg.size
    t = F.unix_seconds("created_utc")
    p = posts.select("game_id", "body", t.alias("created_unix")).where(F.col("created_unix").isNotNull())
    p = p.withColumn("_bucket", F.floor(F.col("created_unix") / b))
    first = F.floor(F.col("window_start") / b)
    w = bursts.select(
        "game_id", F.col("window_start").alias("in_window_starting_at"), "valid_window_size", "mid_window",
        F.explode(F.array(first, first + 1)).alias("_bucket"),
    )
    j = p.join(w, ["game_id", "_bucket"]).where(
        (F.col("created_unix") >= F.col("in_window_starting_at"))
        & (F.col("created_unix") <= F.col("in_window_starting_at") + b)
    )
    return j.select(
        "game_id", "body", "created_unix", "in_window_starting_at", "valid_window_size", "mid_window",
        (F.abs(F.col("created_unix") - F.col("mid_window")) < cfg.buffer).alias("is_useful"),
    )


def vote(seconds: DataFrame, hits_col: str, sizes: Iterable[int] = (60,), cfg: DetectorConfig = DEFAULT) -> DataFrame:
    """Word-list share among the posts at each burst midpoint, for bursts of the given sizes.

    The counts are taken where the bursts are found, so this equals grouping the
    useful burst posts by (game, midpoint) without materialising them.  A size
    and a midpoint belong to one window start.
    """
    sizes = [int(z) for z in sizes]
    b = _bursts(seconds, cfg, {"n_posts": "n", "n_hits": hits_col}, sizes)
    b = b.where(F.col("valid_window_size").isin(sizes) & (F.col("n_posts") > 0))
    return b.select("game_id", F.col("valid_window_size").alias("window_size"), "mid_window", "n_posts", "n_hits",
                    (F.col("n_hits") / F.col("n_posts")).alias("share"))


def candidate_events(votes: DataFrame, threshold: float = 0.2) -> DataFrame:
    """Midpoints whose hit share is strictly above the threshold."""
    return votes.where(F.col("share") > threshold).select("game_id", "mid_window", "n_posts", "n_hits", "share")


def cluster_predictions(candidates: DataFrame, gap: int = 60, keep_last: bool = False,
                        keys: Iterable[str] = (), out: str = "goal_time") -> DataFrame:
    """Merge each game's sorted candidate midpoints into predicted times.

    Neighbours closer than ``gap`` form a chain; each chain gives
    floor((first + last) / 2).  Unless ``keep_last``, a final chain of one
    candidate is dropped when the game has other candidates.
    """
    keys = list(keys)
    part = [*keys, "game_id"]
    w = Window.partitionBy(*part).orderBy("mid_window")
    prev = F.lag("mid_window").over(w)
    starts = F.when(prev.isNull() | ((F.col("mid_window") - prev) >= gap), 1).otherwise(0)
    c = candidates.select(*part, "mid_window").withColumn("_new", starts)
    c = c.withColumn("_chain", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    chains = c.groupBy(*part, "_chain").agg(
        F.min("mid_window").alias("_first"), F.max("mid_window").alias("_last"), F.count(F.lit(1)).alias("_k")
    )
    g = Window.partitionBy(*part)
    chains = chains.withColumn("_chains", F.max("_chain").over(g)).withColumn("_total", F.sum("_k").over(g))
    if not keep_last:
        lone_last = (F.col("_chain") == F.col("_chains")) & (F.col("_k") == 1) & (F.col("_total") > 1)
        chains = chains.where(~lone_last)
    return chains.select(*part, F.floor((F.col("_first") + F.col("_last")) / 2).cast("bigint").alias(out))


def first_detections(posts: DataFrame, goals: DataFrame, cfg: DetectorConfig = DEFAULT, tolerance: int = 180) -> DataFrame:
    """When each goal was first pointed to by a candidate, had the posts been searched as they arrived.

    ``posts`` carry their arrival time in ``retrieved_on``; ``goals`` are (game_id, event_index, goal_time).  Only windows with a
    midpoint from a goal to ``tolerance`` seconds later are replayed: their counts add up in order of arrival, and the first
    arrival after which a window passes the burst test and the vote is its time.
    """
    z, half = cfg.classify_size, cfg.classify_size // 2
    outer = max(cfg.size, max(cfg.sizes))
    hits = lexicon_hit(letter_tokens(F.col("body")), cfg.lexicon)
    seconds = posts.select("game_id", F.unix_seconds("created_utc").alias("t"), "retrieved_on", hits.alias("hit")).groupBy(
        "game_id", "t", "retrieved_on").agg(F.count("*").alias("n"), F.sum("hit").alias("hits"))
    first = F.col("goal_time") - half
    starts = goals.select("game_id", F.explode(F.sequence(first, first + tolerance)).alias("s")).distinct()
    if cfg.step > 1:
        starts = starts.where(F.pmod("s", F.lit(cfg.step)) == 0)
    bucket = lambda c: F.floor(F.col(c) / (outer + 1))
    starts = starts.withColumn("_bucket", F.explode(F.array(bucket("s"), bucket("s") + 1)))
    at = F.col("t") - F.col("s")
    near = seconds.withColumn("_bucket", bucket("t")).join(starts, ["game_id", "_bucket"]).where(at.between(0, outer))
    by_arrival = Window.partitionBy("game_id", "s").orderBy("retrieved_on")
    so_far = lambda cond, c: F.sum(F.when(cond, F.col(c)).otherwise(0)).over(by_arrival)
    middle = (F.abs(at - half) < cfg.buffer) & (at <= cfg.size)
    state = near.select("game_id", "s", "retrieved_on", *(so_far(at < k, "n").alias(f"c{k}") for k in _frames(cfg.sizes)),
                        so_far(middle, "n").alias("n_posts"), so_far(middle, "hits").alias("n_hits"))
    size = F.coalesce(*[F.when(c, F.lit(x)) for c, x in zip(_rises(cfg), cfg.sizes)])
    passed = state.where((size == z) & (F.col("n_posts") > 0)).where(F.col("n_hits") / F.col("n_posts") > cfg.threshold)
    found = passed.groupBy("game_id", (F.col("s") + half).alias("mid_window")).agg(F.min("retrieved_on").alias("_at"))
    seen = goals.join(found, "game_id").where(F.col("mid_window").between(F.col("goal_time"), F.col("goal_time") + tolerance))
    seen = seen.groupBy("game_id", "event_index").agg(F.min("_at").alias("detected_at"))
    return goals.join(seen, ["game_id", "event_index"], "left").withColumn("delay", F.col("detected_at") - F.col("goal_time"))
