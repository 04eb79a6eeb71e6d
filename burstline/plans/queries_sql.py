"""Plain-SQL statements of the named queries, in DuckDB SQL over the raw tables.

Each statement restates what a query returns in its plainest form (explicit
window expansion, correlated EXISTS, per-row subqueries), independent of the
Spark plans, so that tests can compare the two.  The raw tables are views named
comments, submissions, tweets, linescores, livefeeds, teams and channels.
"""

from __future__ import annotations

# Reusable named sub-queries; each may refer to the ones before it.
STAGES: dict[str, str] = {}

STAGES["games"] = r"""
SELECT game_id, home_team_id, home_team_name, away_team_id, away_team_name, start_time, end_time FROM (
  SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY end_time DESC, start_time DESC,
         home_team_id DESC, home_team_name DESC, away_team_id DESC, away_team_name DESC) AS rn
  FROM (
    SELECT gameID AS game_id,
           teams.home.team.id AS home_team_id, teams.home.team.name AS home_team_name,
           teams.away.team.id AS away_team_id, teams.away.team.name AS away_team_name,
           try_strptime(periods[1].startTime, '%Y-%m-%dT%H:%M:%SZ') AS start_time,
           try_strptime(periods[len(periods)].endTime, '%Y-%m-%dT%H:%M:%SZ') AS end_time
    FROM linescores
    WHERE messageNumber IS DISTINCT FROM 2 AND len(periods) > 0
  ) x
  WHERE game_id IS NOT NULL AND home_team_id IS NOT NULL AND home_team_name IS NOT NULL
    AND away_team_id IS NOT NULL AND away_team_name IS NOT NULL
    AND start_time IS NOT NULL AND end_time IS NOT NULL
) y WHERE rn = 1
"""

STAGES["plays"] = r"""
SELECT CAST(gamePk AS VARCHAR) AS game_id,
       CAST(i - 1 AS INTEGER) AS event_index,
       liveData.plays.allPlays[i].result.event AS event_name,
       try_strptime(liveData.plays.allPlays[i].about.dateTime, '%Y-%m-%dT%H:%M:%SZ') AS event_datetime,
       TRY_CAST(substr(gameData.datetime.dateTime, 1, 10) AS DATE) AS game_date,
       gameData.teams.home.name AS home_team_name,
       gameData.teams.away.name AS away_team_name,
       replace(gameData.teams.home.name || '_v_' || gameData.teams.away.name, ' ', '-') AS team_summary,
       coalesce(list_contains(liveData.plays.scoringPlays, CAST(i - 1 AS INTEGER)), false) AS is_scoring_event,
       coalesce(list_contains(liveData.plays.penaltyPlays, CAST(i - 1 AS INTEGER)), false) AS is_penalty_event
FROM (
  SELECT *, generate_subscripts(liveData.plays.allPlays, 1) AS i FROM (
    SELECT *, row_number() OVER (PARTITION BY gamePk ORDER BY coalesce(len(liveData.plays.allPlays), 0) DESC,
           try_strptime(liveData.plays.allPlays[-1].about.dateTime, '%Y-%m-%dT%H:%M:%SZ') DESC NULLS LAST) AS rn
    FROM livefeeds
  ) d WHERE rn = 1
) e
"""

STAGES["channel_comments"] = r"""
SELECT c.*, CAST(year(make_timestamp(
         TRY_CAST(regexp_extract(c.created_utc, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) * 1000000)) AS INTEGER) AS year
FROM comments c WHERE c.subreddit IN (SELECT channel FROM channels)
"""

STAGES["channel_submissions"] = r"""
SELECT s.*, CAST(year(make_timestamp(
         TRY_CAST(regexp_extract(s.created_utc, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) * 1000000)) AS INTEGER) AS year
FROM submissions s WHERE s.subreddit IN (SELECT channel FROM channels)
"""

STAGES["threads"] = r"""
SELECT s.title, s.num_comments, s.created_utc, s.id, s.subreddit
FROM submissions s JOIN channels ch ON s.subreddit = ch.channel
WHERE len(list_filter(ch.thread_prefixes, lambda p: starts_with(s.title, p))) > 0
  AND (ch.thread_flairs IS NULL OR (s.link_flair_text IS NOT NULL
       AND coalesce(list_contains(ch.thread_flairs, s.link_flair_text), false)))
  AND s.selftext IS NOT NULL AND s.selftext NOT IN ('[removed]', '[deleted]')
"""

STAGES["tkeys"] = r"""
SELECT t.*, ch.team_id IS NULL AS league,
       CAST(timezone('America/Los_Angeles', timezone('UTC', make_timestamp(
            (TRY_CAST(regexp_extract(t.created_utc, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT)
             + ch.day_shift_seconds) * 1000000))) AS DATE) AS thread_day,
       CASE WHEN ch.team_id IS NULL
            THEN coalesce((SELECT min(tm.name) FROM teams tm
                           WHERE regexp_replace(tm.name, '[^A-Za-z ]', '', 'g') = t.tt), t.tt)
            ELSE (SELECT min(tm.name) FROM teams tm WHERE tm.id = ch.team_id) END AS thread_team
FROM (SELECT *, trim(split_part(regexp_replace(split_part(substr(title, 14, 100), ' - ', 1), '[^A-Za-z ]', '', 'g'),
                     ' at ', 1)) AS tt FROM threads) t
JOIN channels ch ON t.subreddit = ch.channel
"""

STAGES["mgames"] = r"""
SELECT *, CAST(timezone('America/Los_Angeles', timezone('UTC', start_time)) AS DATE) AS game_day FROM games
WHERE home_team_name NOT IN ('Team Atlantic', 'Team Central', 'Team Pacific') AND home_team_name <> away_team_name
"""

STAGES["cg"] = r"""
SELECT c.*, k.league, k.thread_day, g.game_id, g.home_team_name, g.away_team_name,
       TRY_CAST(regexp_extract(c.created_utc, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) AS t
FROM comments c
JOIN tkeys k ON c.link_id = 't3_' || k.id
JOIN mgames g ON g.game_day = k.thread_day AND (g.home_team_name = k.thread_team OR g.away_team_name = k.thread_team)
WHERE c.subreddit IN (SELECT channel FROM channels)
  AND TRY_CAST(regexp_extract(c.created_utc, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) > epoch(g.start_time)
  AND TRY_CAST(regexp_extract(c.created_utc, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) < epoch(g.end_time)
"""

_CG_COLS = (
    "author, author_flair_css_class, author_flair_text, body, created_utc, distinguished, edited, id, link_id, "
    "name, parent_id, subreddit, subreddit_id, controversiality, downs, gilded, retrieved_on, score, ups, "
    "archived, score_hidden, thread_day, game_id, home_team_name, away_team_name, t"
)

STAGES["matched"] = rf"""
SELECT game_id, body, make_timestamp(t * 1000000) AS created_utc, home_team_name, away_team_name, subreddit,
       id AS comment_id, replace(away_team_name || '_at_' || home_team_name, ' ', '_') AS gname, thread_day AS date
FROM (SELECT DISTINCT {_CG_COLS} FROM cg WHERE league
      UNION ALL
      SELECT {_CG_COLS} FROM cg WHERE NOT league) u
"""

STAGES["forum_posts"] = r"""
SELECT m.game_id, m.body, m.created_utc, m.home_team_name, m.away_team_name, m.subreddit, m.comment_id,
       CAST(EXISTS (SELECT 1 FROM plays p WHERE p.game_id = m.game_id AND p.event_name = 'Goal'
                    AND epoch(m.created_utc) - epoch(p.event_datetime) > 0
                    AND epoch(m.created_utc) - epoch(p.event_datetime) < 60) AS INTEGER) AS recent_goal,
       CAST(EXISTS (SELECT 1 FROM plays p WHERE p.game_id = m.game_id AND p.event_name = 'Penalty'
                    AND epoch(m.created_utc) - epoch(p.event_datetime) > 0
                    AND epoch(m.created_utc) - epoch(p.event_datetime) < 60) AS INTEGER) AS recent_penalty,
       m.gname, m.date
FROM matched m
WHERE m.game_id IN (SELECT game_id FROM plays WHERE event_name IN ('Goal', 'Penalty'))
"""

STAGES["tw"] = r"""
SELECT tw.*, split_part(string_split(source_file, '_')[-1], '.', 1) AS gid,
       try_strptime(tw.date || ' ' || tw.time, '%Y-%m-%d %H:%M:%S')
         + to_hours(CASE substr(created_at, 21, 3) WHEN 'PDT' THEN 7 WHEN 'PST' THEN 8 END) AS created_utc
FROM tweets tw WHERE substr(created_at, 21, 3) IN ('PDT', 'PST')
"""

STAGES["tig"] = r"""
SELECT tw.id, tw.username, tw.tweet, tw.language, tw.source_file, tw.created_utc,
       g.game_id, g.home_team_name, g.away_team_name, g.start_time, g.end_time
FROM tw JOIN games g ON tw.gid = g.game_id
WHERE tw.created_utc BETWEEN g.start_time AND g.end_time
"""

STAGES["tlab"] = r"""
SELECT t.*,
  CAST(EXISTS (SELECT 1 FROM plays p WHERE p.game_id = t.game_id AND p.is_scoring_event
               AND epoch(t.created_utc) - epoch(p.event_datetime) > 0
               AND epoch(t.created_utc) - epoch(p.event_datetime) < 30) AS INTEGER) AS g,
  CAST(EXISTS (SELECT 1 FROM plays p WHERE p.game_id = t.game_id AND p.is_penalty_event
               AND epoch(t.created_utc) - epoch(p.event_datetime) > 0
               AND epoch(t.created_utc) - epoch(p.event_datetime) < 30) AS INTEGER) AS pen
FROM tig t WHERE t.language = 'en'
"""

STAGES["tweet_posts"] = r"""
SELECT f.game_id, f.tweet AS body, f.created_utc, f.home_team_name, f.away_team_name, 'twitter' AS subreddit,
       CAST(f.id AS VARCHAR) AS comment_id, m.rg AS recent_goal, m.rp AS recent_penalty,
       replace(f.away_team_name || '_at_' || f.home_team_name, ' ', '_') AS gname,
       CAST(timezone('America/Los_Angeles', timezone('UTC', f.created_utc)) AS DATE) AS date
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY game_id, tweet NULLS FIRST, created_utc NULLS FIRST,
             home_team_name NULLS FIRST, away_team_name NULLS FIRST) AS rn FROM tlab) f
JOIN (SELECT id, max(g) AS rg, max(pen) AS rp FROM tlab GROUP BY id) m ON f.id = m.id
WHERE f.rn = 1
"""

STAGES["all_posts"] = r"""
SELECT * FROM forum_posts UNION ALL SELECT * FROM tweet_posts
"""

# Burst windows by brute force: every start joined to every post of its closed
# 60 s window, then conditional counts per sub-window size.
STAGES["ps"] = r"""SELECT game_id, CAST(epoch(created_utc) AS BIGINT) AS t, body FROM {posts}"""

STAGES["bstarts"] = r"""
SELECT DISTINCT game_id, s FROM (SELECT game_id, unnest(range(t - 60, t + 1)) AS s FROM ps)
"""

STAGES["bwin"] = r"""
SELECT st.game_id, st.s, ps.t - st.s AS off FROM bstarts st JOIN ps ON ps.game_id = st.game_id AND ps.t BETWEEN st.s AND st.s + 60
"""

STAGES["bcnt"] = r"""
SELECT game_id, s, z, count(*) FILTER (WHERE off < z // 2) AS l, count(*) FILTER (WHERE off >= z // 2 AND off < z) AS r
FROM bwin, (VALUES (6), (10), (20), (30), (60)) AS zz(z) GROUP BY game_id, s, z
"""

STAGES["bursts"] = r"""
SELECT game_id, s AS window_start, CAST(min(z) AS INTEGER) AS valid_window_size, CAST(s + min(z) // 2 AS BIGINT) AS mid_window
FROM bcnt WHERE l + r >= z AND l < r GROUP BY game_id, s
"""

STAGES["burst_posts"] = r"""
SELECT b.game_id, ps.body, ps.t AS created_unix, b.window_start AS in_window_starting_at, b.valid_window_size,
       b.mid_window, abs(ps.t - b.mid_window) < 1 AS is_useful
FROM bursts b JOIN ps ON ps.game_id = b.game_id AND ps.t BETWEEN b.window_start AND b.window_start + 60
"""

STAGES["votes"] = r"""
SELECT game_id, valid_window_size AS window_size, mid_window, count(*) AS n_posts,
       CAST(sum(CAST(len(list_intersect(regexp_extract_all(lower(coalesce(body, '')), '\p{L}+'), {lexicon})) > 0 AS INTEGER)) AS BIGINT) AS n_hits,
       sum(CAST(len(list_intersect(regexp_extract_all(lower(coalesce(body, '')), '\p{L}+'), {lexicon})) > 0 AS INTEGER)) / count(*) AS share
FROM burst_posts WHERE is_useful GROUP BY game_id, valid_window_size, mid_window
"""

STAGES["cand"] = r"""
SELECT game_id, mid_window, n_posts, n_hits, share FROM votes WHERE window_size = 60 AND share > 0.2
"""

STAGES["chains"] = r"""
SELECT game_id, ch, min(m) AS f, max(m) AS l, count(*) AS k,
       max(ch) OVER (PARTITION BY game_id) AS lastch, sum(count(*)) OVER (PARTITION BY game_id) AS tot
FROM (SELECT game_id, m, sum(nw) OVER (PARTITION BY game_id ORDER BY m ROWS UNBOUNDED PRECEDING) AS ch
      FROM (SELECT game_id, mid_window AS m,
                   CASE WHEN lag(mid_window) OVER (PARTITION BY game_id ORDER BY mid_window) IS NULL
                          OR mid_window - lag(mid_window) OVER (PARTITION BY game_id ORDER BY mid_window) >= 60
                        THEN 1 ELSE 0 END AS nw FROM cand) a) b
GROUP BY game_id, ch
"""

STAGES["preds"] = r"""
SELECT game_id, CAST(floor((f + l) / 2) AS BIGINT) AS goal_time FROM chains WHERE {keep}
"""

STAGES["goals"] = r"""
SELECT game_id, CAST(epoch(event_datetime) AS BIGINT) AS g, event_index,
       row_number() OVER (PARTITION BY game_id ORDER BY epoch(event_datetime), event_index) AS rk
FROM plays WHERE event_name = 'Goal' AND event_datetime IS NOT NULL
"""

STAGES["pp"] = r"""
SELECT p.game_id, p.goal_time,
       (SELECT min(rk) FROM goals g WHERE g.game_id = p.game_id AND abs(p.goal_time - g.g) <= 180) AS fr
FROM preds p
"""

STAGES["pside"] = r"""
SELECT game_id, list_sort(list(goal_time)) AS predicted_goal_times,
       avg(CASE WHEN fr IS NOT NULL THEN 1.0 ELSE 0.0 END) AS precision, count(DISTINCT fr) AS cred
FROM pp GROUP BY game_id
"""

STAGES["gside"] = r"""
SELECT game_id, list_sort(list(g)) AS actual_goal_times, count(*) AS ng,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM preds p WHERE p.game_id = goals.game_id
                                      AND abs(p.goal_time - goals.g) <= 180)) AS found
FROM goals GROUP BY game_id
"""

STAGES["scores"] = r"""
SELECT p.game_id, p.predicted_goal_times, g.actual_goal_times, p.precision, p.cred / g.ng AS recall
FROM pside p JOIN gside g ON p.game_id = g.game_id
"""

STAGES["truth"] = r"""
WITH pm AS (
  SELECT game_id, date_trunc('minute', event_datetime) AS mi, count(*) AS n,
         bool_or(is_scoring_event) AS sc, bool_or(is_penalty_event) AS pe
  FROM plays WHERE event_name NOT IN ('Game Scheduled', 'Game Official') AND event_datetime IS NOT NULL
  GROUP BY ALL),
sp AS (SELECT game_id, unnest(range(min(mi), max(mi) + INTERVAL 1 MINUTE, INTERVAL 1 MINUTE)) AS mi FROM pm GROUP BY game_id)
SELECT sp.game_id, sp.mi AS event_datetime_minute, CAST(coalesce(pm.n, 0) AS INTEGER) AS count,
       coalesce(pm.sc, false) AS is_scoring_event, coalesce(pm.pe, false) AS is_penalty_event,
       CASE WHEN coalesce(pm.sc, false) THEN 'Goal Scored!' END AS event
FROM sp LEFT JOIN pm ON sp.game_id = pm.game_id AND sp.mi = pm.mi
"""

STAGES["activity"] = r"""
WITH pm AS (SELECT game_id, date_trunc('minute', created_utc) AS mi, count(*) AS n FROM all_posts GROUP BY ALL),
sp AS (SELECT game_id, unnest(range(min(mi), max(mi) + INTERVAL 1 MINUTE, INTERVAL 1 MINUTE)) AS mi FROM pm GROUP BY game_id),
mk AS (SELECT DISTINCT game_id, date_trunc('minute', make_timestamp(goal_time * 1000000)) AS mi FROM preds)
SELECT sp.game_id, sp.mi AS event_datetime_minute, CAST(coalesce(pm.n, 0) AS INTEGER) AS count,
       CASE WHEN mk.mi IS NOT NULL THEN 'Goal Detected!!' END AS event
FROM sp LEFT JOIN pm ON sp.game_id = pm.game_id AND sp.mi = pm.mi
LEFT JOIN mk ON sp.game_id = mk.game_id AND sp.mi = mk.mi
"""

GOAL_LEXICON = "['goal', 'score', 'lead', 'net', 'assist', 'play', 'pass', 'good', 'go', 'lol', 'one']"
PENALTY_LEXICON = "['penalty', 'penalties']"
DROP_LONE_LAST = "NOT (ch = lastch AND k = 1 AND tot > 1)"
KEEP_ALL = "true"


def compose(final: str, stages: list[str], **params: str) -> str:
    """A statement with the named stages as a WITH list, in the given order."""
    params.setdefault("posts", "forum_posts")
    params.setdefault("lexicon", GOAL_LEXICON)
    params.setdefault("keep", DROP_LONE_LAST)
    parts = []
    for name in stages:
        body = STAGES[name]
        for key, value in params.items():
            body = body.replace("{" + key + "}", value)
        parts.append(f"{name} AS ({body})")
    return "WITH " + ",\n".join(parts) + "\n" + final


_FORUM = ["games", "plays", "threads", "tkeys", "mgames", "cg", "matched", "forum_posts"]
_TWEETS = ["games", "plays", "tw", "tig", "tlab", "tweet_posts"]
_BOTH = ["games", "plays", "threads", "tkeys", "mgames", "cg", "matched", "forum_posts", "tw", "tig", "tlab",
         "tweet_posts", "all_posts"]
_DETECT = ["ps", "bstarts", "bwin", "bcnt", "bursts", "burst_posts", "votes", "cand", "chains", "preds"]
_SCORE = ["goals", "pp", "pside", "gside", "scores"]

GAMES_FROM_LINESCORES_SQL = compose("SELECT * FROM games", ["games"])
PLAYS_FROM_LIVEFEEDS_SQL = compose("SELECT * FROM plays", ["plays"])
CHANNEL_COMMENTS_SQL = compose("SELECT * FROM channel_comments", ["channel_comments"])
CHANNEL_SUBMISSIONS_SQL = compose("SELECT * FROM channel_submissions", ["channel_submissions"])
GAME_THREADS_SQL = compose("SELECT * FROM threads", ["threads"])
COMMENTS_IN_GAMES_SQL = compose("SELECT * FROM matched", _FORUM[:-1])
FORUM_POSTS_SQL = compose("SELECT * FROM forum_posts", _FORUM)
TWEETS_IN_GAMES_SQL = compose("SELECT * FROM tig", _TWEETS[:4])
TWEET_POSTS_SQL = compose("SELECT * FROM tweet_posts", _TWEETS)
ALL_POSTS_SQL = compose("SELECT * FROM all_posts", _BOTH)
BURST_WINDOWS_SQL = compose("SELECT * FROM bursts", _FORUM + _DETECT[:5])
BURST_POSTS_SQL = compose("SELECT * FROM burst_posts", _FORUM + _DETECT[:6])
CANDIDATE_EVENTS_SQL = compose("SELECT * FROM cand", _FORUM + _DETECT[:8])
GOAL_PREDICTIONS_SQL = compose("SELECT * FROM preds", _FORUM + _DETECT)
GOAL_PREDICTIONS_KEEP_LAST_SQL = compose("SELECT * FROM preds", _FORUM + _DETECT, keep=KEEP_ALL)
PENALTY_PREDICTIONS_SQL = compose("SELECT game_id, goal_time AS penalty_time FROM preds", _FORUM + _DETECT,
                                  lexicon=PENALTY_LEXICON)
PREDICTION_SCORES_SQL = compose("SELECT * FROM scores", _FORUM + _DETECT + _SCORE)
PREDICTION_SCORES_ANY_CREDIT_SQL = compose(
    "SELECT p.game_id, p.predicted_goal_times, g.actual_goal_times, p.precision, g.found / g.ng AS recall "
    "FROM pside p JOIN gside g ON p.game_id = g.game_id", _FORUM + _DETECT + _SCORE[:-1])
DETECTION_SUMMARY_SQL = compose(
    "SELECT count(*) AS games_scored, avg(precision) AS mean_precision, avg(recall) AS mean_recall FROM scores",
    _FORUM + _DETECT + _SCORE)
TWEET_PREDICTION_SCORES_SQL = compose("SELECT * FROM scores", _TWEETS + _DETECT + _SCORE, posts="tweet_posts")
TRUTH_TIMELINE_SQL = compose("SELECT * FROM truth", ["plays", "truth"])
ACTIVITY_TIMELINE_SQL = compose("SELECT * FROM activity", _BOTH + _DETECT + ["activity"])
GOAL_LISTS_SQL = compose(
    "SELECT game_id, list_sort(coalesce(list(CAST(epoch(event_datetime) AS BIGINT)) FILTER (WHERE event_name = 'Goal' "
    "AND event_datetime IS NOT NULL), [])) AS goal_times, list_sort(coalesce(list(CAST(epoch(event_datetime) AS BIGINT)) "
    "FILTER (WHERE event_name = 'Penalty' AND event_datetime IS NOT NULL), [])) AS penalty_times FROM plays GROUP BY game_id",
    ["plays"])
ACTIVITY_HISTOGRAM_SQL = compose(
    "SELECT game_id, make_timestamp(CAST(floor(epoch(created_utc) / 30) * 30 AS BIGINT) * 1000000) AS time_interval, "
    "count(body) AS bin_count FROM forum_posts GROUP BY ALL", _FORUM)
ACTIVITY_BY_SOURCE_SQL = compose(
    "SELECT game_id, date_trunc('minute', created_utc) AS minute, CASE WHEN subreddit = 'twitter' THEN 'twitter' "
    "ELSE 'forum' END AS source, count(*) AS posts FROM all_posts GROUP BY ALL", _BOTH)
TOP_WORDS_BY_LABEL_SQL = compose(
    "SELECT useful, word, count FROM (SELECT useful, word, count, row_number() OVER (PARTITION BY useful "
    "ORDER BY count DESC, word) AS r FROM (SELECT recent_goal AS useful, w AS word, count(*) AS count FROM "
    "(SELECT recent_goal, unnest(regexp_extract_all(lower(coalesce(body, '')), '[\\p{L}\\p{Nd}_]+')) AS w "
    "FROM forum_posts WHERE recent_goal IN (0, 1)) GROUP BY ALL)) WHERE r <= 100", _FORUM)
TERM_SCORES_SQL = compose(
    "SELECT d.game_id, d.mid_window, d.token, d.tf, f.df, ln((n.n + 1) / (f.df + 1)) AS idf, "
    "d.tf * ln((n.n + 1) / (f.df + 1)) AS tf_idf, "
    "(SELECT max(CAST(epoch(p.event_datetime) AS BIGINT)) FROM plays p WHERE p.game_id = d.game_id AND p.event_name = 'Goal' "
    " AND d.mid_window - epoch(p.event_datetime) > 0 AND d.mid_window - epoch(p.event_datetime) < 60) AS near_goal "
    "FROM (SELECT game_id, mid_window, token, count(*) AS tf FROM (SELECT game_id, mid_window, "
    "unnest(regexp_extract_all(lower(coalesce(body, '')), '[\\p{L}\\p{Nd}_]+')) AS token FROM burst_posts) GROUP BY ALL) d "
    "JOIN (SELECT token, count(*) AS df FROM (SELECT DISTINCT game_id, mid_window, "
    "unnest(regexp_extract_all(lower(coalesce(body, '')), '[\\p{L}\\p{Nd}_]+')) AS token FROM burst_posts) GROUP BY token) f "
    "ON d.token = f.token, (SELECT count(*) AS n FROM (SELECT DISTINCT game_id, mid_window FROM bursts)) n",
    _FORUM + _DETECT[:6])
GAME_POST_VOLUME_SQL = compose(
    "SELECT g.game_id, (SELECT count(*) FROM forum_posts f WHERE f.game_id = g.game_id) AS forum_posts, "
    "(SELECT count(*) FROM tweet_posts t WHERE t.game_id = g.game_id) AS tweet_posts, "
    "(SELECT count(*) FROM plays p WHERE p.game_id = g.game_id AND p.event_name = 'Goal') AS goals FROM games g", _BOTH)

STAGES["plan"] = r"""
SELECT g.game_id,
       '"' || h.name || '" OR "' || h.teamName || '" OR "' || a.name || '" OR "' || a.teamName || '"' AS keywords,
       CAST(g.start_time AS DATE) - 1 AS since, CAST(g.end_time AS DATE) + 2 AS until,
       replace(h.name || '_v_' || a.name || '_' || strftime(g.start_time, '%Y-%m-%d') || '_' || g.game_id, ' ', '_') AS file_stem,
       [lower(h.name), lower(h.teamName), lower(a.name), lower(a.teamName)] AS names
FROM games g JOIN teams h ON g.home_team_id = h.id JOIN teams a ON g.away_team_id = a.id
WHERE substr(g.game_id, 5, 2) = '02'
"""

STAGES["kw"] = r"""
SELECT DISTINCT p.game_id, tw.id AS tweet_id, tw.created_utc
FROM tw JOIN plan p ON CAST(tw.created_utc AS DATE) BETWEEN p.since AND p.until
WHERE tw.language = 'en' AND tw.created_utc IS NOT NULL
  AND len(list_filter(p.names, lambda n: regexp_matches(lower(coalesce(tw.tweet, '')),
        '(^|[^\p{L}\p{Nd}])\Q' || n || '\E($|[^\p{L}\p{Nd}])'))) > 0
"""

WINDOWED_POSTS_SQL = compose(
    "SELECT f.*, CAST(epoch(f.created_utc) AS BIGINT) AS created_unix, 60 AS window_size, 1 AS step_size, "
    "unnest(range(CAST(epoch(f.created_utc) AS BIGINT) - 60, CAST(epoch(f.created_utc) AS BIGINT) + 1)) "
    "AS in_window_starting_at FROM forum_posts f", _FORUM)
REGULAR_SEASON_GAMES_SQL = compose("SELECT * FROM games WHERE substr(game_id, 5, 2) = '02'", ["games"])
TWEET_SEARCH_PLAN_SQL = compose("SELECT game_id, keywords, since, until, file_stem FROM plan", ["games", "plan"])
PENDING_SEARCHES_SQL = compose(
    "SELECT game_id, keywords, since, until, file_stem FROM plan p WHERE NOT EXISTS "
    "(SELECT 1 FROM tweets t WHERE t.source_file = 'Finished_' || p.file_stem || '.json')", ["games", "plan"])
KEYWORD_MATCHED_TWEETS_SQL = compose("SELECT * FROM kw", ["games", "plan", "tw", "kw"])
THREADS_PER_GAME_SQL = compose(
    "SELECT g.game_id, k.subreddit, count(*) AS threads FROM tkeys k JOIN mgames g ON g.game_day = k.thread_day "
    "AND (g.home_team_name = k.thread_team OR g.away_team_name = k.thread_team) GROUP BY ALL",
    ["games", "threads", "tkeys", "mgames"])
UNMATCHED_THREADS_SQL = compose(
    "SELECT id, subreddit, title, thread_day, thread_team FROM tkeys k WHERE NOT EXISTS (SELECT 1 FROM mgames g "
    "WHERE g.game_day = k.thread_day AND (g.home_team_name = k.thread_team OR g.away_team_name = k.thread_team))",
    ["games", "threads", "tkeys", "mgames"])
TWEET_VALIDATION_SQL = compose(
    "SELECT id, source_file, 'bad_zone' AS reason FROM tweets WHERE coalesce(substr(created_at, 21, 3), '') NOT IN ('PDT', 'PST') "
    "UNION ALL SELECT id, source_file, 'bad_time' FROM tweets WHERE try_strptime(date, '%Y-%m-%d') IS NULL "
    "OR try_strptime(time, '%H:%M:%S') IS NULL "
    "UNION ALL SELECT id, source_file, 'no_game' FROM tweets WHERE split_part(string_split(source_file, '_')[-1], '.', 1) "
    "NOT IN (SELECT game_id FROM games) OR source_file IS NULL", ["games"])
POST_TOKENS_SQL = compose(
    "SELECT comment_id, game_id, subreddit, regexp_extract_all(lower(coalesce(body, '')), '[\\p{L}\\p{Nd}_]+') AS tokens "
    "FROM forum_posts", _FORUM)
WINDOW_DOCUMENTS_SQL = compose(
    "SELECT game_id, mid_window, list(regexp_extract_all(lower(coalesce(body, '')), '[\\p{L}\\p{Nd}_]+') "
    "ORDER BY created_unix, body NULLS FIRST) AS comment_summary FROM burst_posts GROUP BY game_id, mid_window",
    _FORUM + _DETECT[:6])
WINDOW_DOCUMENTS_DISTINCT_POSTS_SQL = compose(
    "SELECT game_id, mid_window, list(regexp_extract_all(lower(coalesce(body, '')), '[\\p{L}\\p{Nd}_]+') "
    "ORDER BY created_unix, body NULLS FIRST) AS comment_summary FROM (SELECT DISTINCT game_id, mid_window, "
    "created_unix, body FROM burst_posts) GROUP BY game_id, mid_window", _FORUM + _DETECT[:6])
ACTIVITY_SUMMARY_SQL = compose(
    "SELECT grouping, value, count(*) AS posts FROM ("
    "SELECT 'year' AS grouping, CAST(year(created_utc) AS VARCHAR) AS value FROM all_posts "
    "UNION ALL SELECT 'channel', subreddit FROM all_posts "
    "UNION ALL SELECT 'team', home_team_name FROM all_posts "
    "UNION ALL SELECT 'team', away_team_name FROM all_posts) GROUP BY ALL", _BOTH)
PREDICTION_SCORES_WITH_EMPTY_GAMES_SQL = compose(
    "SELECT coalesce(p.game_id, g.game_id) AS game_id, coalesce(p.predicted_goal_times, []) AS predicted_goal_times, "
    "coalesce(g.actual_goal_times, []) AS actual_goal_times, "
    "CASE WHEN p.game_id IS NOT NULL AND g.game_id IS NOT NULL THEN p.precision WHEN p.game_id IS NOT NULL THEN 0.0 END AS precision, "
    "CASE WHEN p.game_id IS NOT NULL AND g.game_id IS NOT NULL THEN p.cred / g.ng WHEN g.game_id IS NOT NULL THEN 0.0 END AS recall "
    "FROM pside p FULL OUTER JOIN gside g ON p.game_id = g.game_id", _FORUM + _DETECT + _SCORE[:-1])

THREAD_COMMENTS_SQL = compose(
    "SELECT c.*, t.title AS sub_title, t.num_comments AS sub_num_comments, t.created_utc AS sub_created_utc, "
    "t.id AS sub_id, t.subreddit AS sub_subreddit FROM comments c JOIN threads t ON c.link_id = 't3_' || t.id "
    "WHERE c.subreddit IN (SELECT channel FROM channels)", ["threads"])
COMMENT_UPSERT_SQL = (
    "SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY retrieved_on DESC, "
    "score DESC NULLS LAST, body DESC NULLS LAST, author DESC NULLS LAST, author_flair_css_class DESC NULLS LAST, "
    "author_flair_text DESC NULLS LAST, created_utc DESC NULLS LAST, distinguished DESC NULLS LAST, "
    "edited DESC NULLS LAST, link_id DESC NULLS LAST, name DESC NULLS LAST, parent_id DESC NULLS LAST, "
    "subreddit DESC NULLS LAST, subreddit_id DESC NULLS LAST, controversiality DESC NULLS LAST, "
    "downs DESC NULLS LAST, gilded DESC NULLS LAST, ups DESC NULLS LAST, archived DESC NULLS LAST, "
    "score_hidden DESC NULLS LAST) AS rn FROM comments) WHERE rn = 1"
)
TIMELINE_COMPARISON_SQL = compose(
    "SELECT a.game_id, a.event_datetime_minute, a.count AS activity_count, a.event AS event_detected, "
    "t.event AS event_ground_truth FROM activity a JOIN truth t ON a.game_id = t.game_id "
    "AND a.event_datetime_minute = t.event_datetime_minute", _BOTH + _DETECT + ["activity", "truth"])
_SUMMARY = "SELECT count(*) AS games_scored, avg(precision) AS mean_precision, avg(recall) AS mean_recall FROM scores"
SCORES_BY_SOURCE_SQL = (
    "SELECT 'forum' AS source, * FROM (" + compose(_SUMMARY, _FORUM + _DETECT + _SCORE) + ") "
    "UNION ALL SELECT 'twitter' AS source, * FROM ("
    + compose(_SUMMARY, _TWEETS + _DETECT + _SCORE, posts="tweet_posts") + ")"
)

STAGES["scand"] = r"""
SELECT v.game_id, v.window_size, r.r AS threshold, v.mid_window FROM votes v, (VALUES {thresholds}) AS r(r) WHERE v.share > r.r
"""

STAGES["schains"] = r"""
SELECT window_size, threshold, game_id, ch, min(m) AS f, max(m) AS l, count(*) AS k,
       max(ch) OVER (PARTITION BY window_size, threshold, game_id) AS lastch,
       sum(count(*)) OVER (PARTITION BY window_size, threshold, game_id) AS tot
FROM (SELECT window_size, threshold, game_id, m,
             sum(nw) OVER (PARTITION BY window_size, threshold, game_id ORDER BY m ROWS UNBOUNDED PRECEDING) AS ch
      FROM (SELECT window_size, threshold, game_id, mid_window AS m,
                   CASE WHEN lag(mid_window) OVER w IS NULL OR mid_window - lag(mid_window) OVER w >= 60
                        THEN 1 ELSE 0 END AS nw
            FROM scand WINDOW w AS (PARTITION BY window_size, threshold, game_id ORDER BY mid_window)) a) b
GROUP BY window_size, threshold, game_id, ch
"""

STAGES["sscores"] = r"""
SELECT p.window_size, p.threshold, p.tolerance, p.game_id, p.precision, p.cred / g.ng AS recall
FROM (SELECT window_size, threshold, tolerance, game_id, avg(CASE WHEN fr IS NOT NULL THEN 1.0 ELSE 0.0 END) AS precision,
             count(DISTINCT fr) AS cred
      FROM (SELECT s.*, (SELECT min(rk) FROM goals g WHERE g.game_id = s.game_id AND abs(s.goal_time - g.g) <= s.tolerance) AS fr
            FROM (SELECT window_size, threshold, game_id, CAST(floor((f + l) / 2) AS BIGINT) AS goal_time, d.d AS tolerance
                  FROM schains, (VALUES {tolerances}) AS d(d) WHERE NOT (ch = lastch AND k = 1 AND tot > 1)) s) x
      GROUP BY ALL) p
JOIN (SELECT game_id, count(*) AS ng FROM goals GROUP BY game_id) g ON p.game_id = g.game_id
"""

_SWEEP_FINAL = (
    "SELECT CAST(z.z AS INTEGER) AS window_size, CAST(r.r AS DOUBLE) AS threshold, CAST(d.d AS INTEGER) AS tolerance, "
    "count(s.game_id) AS games_scored, avg(s.precision) AS mean_precision, avg(s.recall) AS mean_recall "
    "FROM (VALUES (6), (10), (20), (30), (60)) AS z(z), (VALUES {thresholds}) AS r(r), (VALUES {tolerances}) AS d(d) "
    "LEFT JOIN sscores s ON s.window_size = z.z AND s.threshold = r.r AND s.tolerance = d.d GROUP BY ALL"
)
_SWEEP_STAGES = _FORUM + _DETECT[:7] + ["goals", "scand", "schains", "sscores"]
DETECTOR_PARAMETER_SWEEP_SQL = compose(
    _SWEEP_FINAL.replace("{thresholds}", "(0.1), (0.2), (0.3)").replace("{tolerances}", "(30), (60), (180)"),
    _SWEEP_STAGES, thresholds="(0.1), (0.2), (0.3)", tolerances="(30), (60), (180)")
WINDOW_SIZE_COMPARISON_SQL = compose(
    "SELECT window_size, games_scored, mean_precision, mean_recall FROM ("
    + _SWEEP_FINAL.replace("{thresholds}", "(0.2)").replace("{tolerances}", "(180)") + ")",
    _SWEEP_STAGES, thresholds="(0.2)", tolerances="(180)")
LINESCORE_AUDIT_SQL = r"""
SELECT gameID AS game_id, CASE
  WHEN messageNumber = 2 THEN 'not_found'
  WHEN periods IS NULL OR len(periods) = 0 THEN 'no_periods'
  WHEN periods[len(periods)].endTime IS NULL THEN 'in_progress'
  WHEN gameID IS NULL OR teams.home.team.id IS NULL OR teams.home.team.name IS NULL OR teams.away.team.id IS NULL
       OR teams.away.team.name IS NULL OR periods[1].startTime IS NULL THEN 'incomplete'
  ELSE 'ok' END AS status, count(*) AS lines
FROM linescores GROUP BY ALL
"""
COMMENT_VALIDATION_SQL = r"""
SELECT id, link_id, created_utc, 'bad_time' AS reason FROM comments
WHERE created_utc IS NULL OR NOT regexp_full_match(created_utc, '\s*[+-]?[0-9]+\s*')
UNION ALL
SELECT id, link_id, created_utc, 'no_body' AS reason FROM comments WHERE body IS NULL
"""
TEAM_DIRECTORY_SQL = "SELECT id AS team_id, name AS full_name, teamName AS nickname, abbreviation FROM teams"
LANDED_GAME_IDS_SQL = (
    "SELECT DISTINCT gameID AS game_id FROM linescores WHERE messageNumber IS DISTINCT FROM 2 AND gameID IS NOT NULL"
)

# Query name -> statement.

_TIME = r"TRY_CAST(regexp_extract(c.created_utc, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT)"
STAGES["latest"] = COMMENT_UPSERT_SQL
THREAD_COMMENT_GAPS_SQL = compose(rf"""
SELECT id, subreddit, reported, found, found_when_counted, CASE WHEN reported IS NOT NULL THEN greatest(reported - found_when_counted, 0) END AS missing
FROM (SELECT t.id, t.subreddit, t.num_comments AS reported,
             (SELECT count(DISTINCT c.id) FROM comments c WHERE c.link_id = 't3_' || t.id) AS found,
             (SELECT count(DISTINCT c.id) FROM comments c WHERE c.link_id = 't3_' || t.id AND {_TIME} <= s.retrieved_on) AS found_when_counted
      FROM threads t JOIN submissions s ON s.id = t.id)""", ["threads"])
STAGES["recovered"] = rf"""
SELECT g.game_id, c.body, make_timestamp({_TIME} * 1000000) AS created_utc, g.home_team_name, g.away_team_name, c.subreddit, c.id AS comment_id,
       replace(g.away_team_name || '_at_' || g.home_team_name, ' ', '_') AS gname, g.game_day AS date
FROM latest c JOIN channels ch ON ch.channel = c.subreddit JOIN teams tm ON tm.id = ch.team_id
JOIN mgames g ON tm.name IN (g.home_team_name, g.away_team_name) AND {_TIME} > epoch(g.start_time) AND {_TIME} < epoch(g.end_time)
WHERE NOT EXISTS (SELECT 1 FROM matched m WHERE m.game_id = g.game_id AND m.comment_id = c.id)
"""
STAGES["recovered_posts"] = STAGES["forum_posts"].replace("FROM matched m", "FROM recovered m")
RECOVERED_GAME_POSTS_SQL = compose("SELECT * FROM recovered_posts", [*_FORUM[:-1], "latest", "recovered", "recovered_posts"])
PLAY_REACTION_CURVE_SQL = compose("""
SELECT event_name, source, CAST(o AS INTEGER) AS second_offset, count(DISTINCT (game_id, event_index)) AS plays,
       CAST(sum(CASE WHEN t - play = o THEN n ELSE 0 END) AS BIGINT) AS posts
FROM (SELECT p.game_id, p.event_index, p.event_name, epoch(p.event_datetime) AS play, a.source, a.t, a.n FROM plays p
      JOIN (SELECT game_id, CASE WHEN subreddit = 'twitter' THEN 'twitter' ELSE 'forum' END AS source, epoch(created_utc) AS t, count(*) AS n
            FROM all_posts GROUP BY ALL) a ON a.game_id = p.game_id
      WHERE p.event_name IS NOT NULL AND p.event_datetime IS NOT NULL), range(-60, 181) r(o)
GROUP BY event_name, source, o""", _BOTH)
STAGES["channel_posts"] = rf"""
SELECT c.subreddit AS game_id, make_timestamp({_TIME} * 1000000) AS created_utc, c.body
FROM latest c WHERE c.subreddit IN (SELECT channel FROM channels) AND {_TIME} IS NOT NULL
"""
STAGES["spans"] = r"""
SELECT game_id, min(window_start) AS event_start, max(window_start + valid_window_size) AS event_end
FROM (SELECT *, sum(fresh) OVER (PARTITION BY game_id ORDER BY mid_window RANGE UNBOUNDED PRECEDING) AS chain
      FROM (SELECT b.*, CAST(NOT EXISTS (SELECT 1 FROM bursts o WHERE o.game_id = b.game_id AND o.mid_window < b.mid_window
                                         AND o.mid_window > b.mid_window - 60) AS INTEGER)
                        / (SELECT count(*) FROM bursts o WHERE o.game_id = b.game_id AND o.mid_window = b.mid_window) AS fresh FROM bursts b))
GROUP BY game_id, round(chain)
"""
STAGES["event_words"] = r"""
SELECT game_id, event_start, word, count(*) AS n FROM (
  SELECT e.game_id, e.event_start, unnest(regexp_extract_all(lower(coalesce(ps.body, '')), '[\p{L}\p{Nd}_]+')) AS word
  FROM spans e JOIN ps ON ps.game_id = e.game_id AND ps.t >= e.event_start AND ps.t < e.event_end) GROUP BY ALL
"""
STAGES["telling_words"] = r"""
SELECT game_id, event_start, list(word ORDER BY score DESC, word)[1:10] AS top_words
FROM (SELECT *, round(n * ln(((SELECT count(*) FROM spans) + 1) / (count(*) OVER (PARTITION BY word) + 1)), 9) AS score FROM event_words)
GROUP BY game_id, event_start
"""
CHANNEL_EVENT_DETECTION_SQL = compose("""
SELECT e.game_id AS subreddit, e.event_start, e.event_end,
       (SELECT count(*) FROM ps WHERE ps.game_id = e.game_id AND ps.t >= e.event_start AND ps.t < e.event_end) AS comments,
       coalesce(w.top_words, []) AS top_words
FROM spans e LEFT JOIN telling_words w ON w.game_id = e.game_id AND w.event_start = e.event_start""",
    ["latest", "channel_posts", *_DETECT[:5], "spans", "event_words", "telling_words"], posts="channel_posts")


ORACLES: dict[str, str] = {
    "games_from_linescores": GAMES_FROM_LINESCORES_SQL,
    "plays_from_livefeeds": PLAYS_FROM_LIVEFEEDS_SQL,
    "team_directory": TEAM_DIRECTORY_SQL,
    "landed_game_ids": LANDED_GAME_IDS_SQL,
    "linescore_audit": LINESCORE_AUDIT_SQL,
    "goal_lists": GOAL_LISTS_SQL,
    "channel_comments": CHANNEL_COMMENTS_SQL,
    "channel_submissions": CHANNEL_SUBMISSIONS_SQL,
    "game_threads": GAME_THREADS_SQL,
    "comments_in_games": COMMENTS_IN_GAMES_SQL,
    "forum_posts": FORUM_POSTS_SQL,
    "comment_validation": COMMENT_VALIDATION_SQL,
    "tweets_in_games": TWEETS_IN_GAMES_SQL,
    "tweet_posts": TWEET_POSTS_SQL,
    "all_posts": ALL_POSTS_SQL,
    "burst_windows": BURST_WINDOWS_SQL,
    "burst_posts": BURST_POSTS_SQL,
    "candidate_events": CANDIDATE_EVENTS_SQL,
    "goal_predictions": GOAL_PREDICTIONS_SQL,
    "goal_predictions_keep_last": GOAL_PREDICTIONS_KEEP_LAST_SQL,
    "penalty_predictions": PENALTY_PREDICTIONS_SQL,
    "prediction_scores": PREDICTION_SCORES_SQL,
    "prediction_scores_any_credit": PREDICTION_SCORES_ANY_CREDIT_SQL,
    "detection_summary": DETECTION_SUMMARY_SQL,
    "forum_goal_detection": PREDICTION_SCORES_SQL,
    "tweet_goal_detection": TWEET_PREDICTION_SCORES_SQL,
    "truth_timeline": TRUTH_TIMELINE_SQL,
    "activity_timeline": ACTIVITY_TIMELINE_SQL,
    "activity_histogram": ACTIVITY_HISTOGRAM_SQL,
    "activity_by_source": ACTIVITY_BY_SOURCE_SQL,
    "game_post_volume": GAME_POST_VOLUME_SQL,
    "regular_season_games": REGULAR_SEASON_GAMES_SQL,
    "thread_comments": THREAD_COMMENTS_SQL,
    "windowed_posts": WINDOWED_POSTS_SQL,
    "comment_upsert": COMMENT_UPSERT_SQL,
    "timeline_comparison": TIMELINE_COMPARISON_SQL,
    "scores_by_source": SCORES_BY_SOURCE_SQL,
    "detector_parameter_sweep": DETECTOR_PARAMETER_SWEEP_SQL,
    "window_size_comparison": WINDOW_SIZE_COMPARISON_SQL,
    "tweet_search_plan": TWEET_SEARCH_PLAN_SQL,
    "pending_searches": PENDING_SEARCHES_SQL,
    "keyword_matched_tweets": KEYWORD_MATCHED_TWEETS_SQL,
    "threads_per_game": THREADS_PER_GAME_SQL,
    "unmatched_threads": UNMATCHED_THREADS_SQL,
    "tweet_validation": TWEET_VALIDATION_SQL,
    "activity_summary": ACTIVITY_SUMMARY_SQL,
    "prediction_scores_with_empty_games": PREDICTION_SCORES_WITH_EMPTY_GAMES_SQL,
    "thread_comment_gaps": THREAD_COMMENT_GAPS_SQL,
    "recovered_game_posts": RECOVERED_GAME_POSTS_SQL,
    "play_reaction_curve": PLAY_REACTION_CURVE_SQL,
    "channel_event_detection": CHANNEL_EVENT_DETECTION_SQL,
}
