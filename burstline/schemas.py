"""Fixed schemas of the raw dumps and the layout of the shared post table."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


COMMENT_STRING_FIELDS = (
    "author", "author_flair_css_class", "author_flair_text", "body", "created_utc",
    "distinguished", "edited", "id", "link_id", "name", "parent_id", "subreddit", "subreddit_id",
)
COMMENT_LONG_FIELDS = ("controversiality", "downs", "gilded", "retrieved_on", "score", "ups")
COMMENT_BOOL_FIELDS = ("archived", "score_hidden")
COMMENT_FIELDS = COMMENT_STRING_FIELDS + COMMENT_LONG_FIELDS + COMMENT_BOOL_FIELDS

SUBMISSION_STRING_FIELDS = (
    "author", "author_flair_css_class", "author_flair_text", "created_utc", "distinguished",
    "domain", "from", "from_id", "from_kind", "id", "link_flair_css_class", "link_flair_text",
    "media", "name", "permalink", "secure_media", "selftext", "subreddit", "subreddit_id",
    "thumbnail", "title", "url",
)
SUBMISSION_LONG_FIELDS = ("created", "downs", "gilded", "num_comments", "retrieved_on", "score", "ups")
SUBMISSION_BOOL_FIELDS = ("archived", "edited", "hide_score", "is_self", "over_18", "quarantine", "saved", "stickied")
SUBMISSION_FIELDS = SUBMISSION_STRING_FIELDS + SUBMISSION_LONG_FIELDS + SUBMISSION_BOOL_FIELDS


def struct(*fields: tuple[str, DataType]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


S, L, B, I = StringType(), LongType(), BooleanType(), IntegerType()


def _flat(strings, longs, bools) -> StructType:
    return struct(*[(c, S) for c in strings], *[(c, L) for c in longs], *[(c, B) for c in bools])


COMMENTS = _flat(COMMENT_STRING_FIELDS, COMMENT_LONG_FIELDS, COMMENT_BOOL_FIELDS)
SUBMISSIONS = _flat(SUBMISSION_STRING_FIELDS, SUBMISSION_LONG_FIELDS, SUBMISSION_BOOL_FIELDS)

_USER = ArrayType(struct(("id", S), ("name", S), ("screen_name", S)))
_STRINGS = ArrayType(S)
TWEETS = struct(
    ("id", L), ("conversation_id", S), ("created_at", S), ("date", S), ("time", S), ("timezone", S),
    ("user_id", L), ("username", S), ("name", S), ("place", S), ("tweet", S), ("language", S),
    ("mentions", _USER), ("urls", _STRINGS), ("photos", _STRINGS), ("replies_count", L),
    ("retweets_count", L), ("likes_count", L), ("hashtags", _STRINGS), ("cashtags", _STRINGS),
    ("link", S), ("retweet", B), ("quote_url", S), ("video", L), ("thumbnail", S), ("near", S),
    ("geo", S), ("source", S), ("user_rt_id", S), ("user_rt", S), ("retweet_id", S),
    ("reply_to", _USER), ("retweet_date", S), ("translate", S), ("trans_src", S), ("trans_dest", S),
    ("source_file", S),
)

_SIDE = struct(("team", struct(("id", L), ("name", S))))
LINESCORES = struct(
    ("gameID", S), ("messageNumber", I), ("teams", struct(("home", _SIDE), ("away", _SIDE))),
    ("periods", ArrayType(struct(("startTime", S), ("endTime", S)))),
)

_NAMED = struct(("name", S))
_PLAY = struct(("result", struct(("event", S))), ("about", struct(("dateTime", S))))
LIVEFEEDS = struct(
    ("gamePk", L),
    ("gameData", struct(("datetime", struct(("dateTime", S))), ("teams", struct(("home", _NAMED), ("away", _NAMED))))),
    ("liveData", struct(("plays", struct(
        ("scoringPlays", ArrayType(I)), ("penaltyPlays", ArrayType(I)), ("allPlays", ArrayType(_PLAY)),
    )))),
)

TEAMS = struct(("id", L), ("name", S), ("teamName", S), ("abbreviation", S))

CHANNELS = struct(
    ("channel", S), ("team_id", L), ("day_shift_seconds", L), ("thread_prefixes", _STRINGS), ("thread_flairs", _STRINGS),
)

RAW = {
    "comments": COMMENTS,
    "submissions": SUBMISSIONS,
    "archive_submissions": SUBMISSIONS,
    "tweets": TWEETS,
    "linescores": LINESCORES,
    "livefeeds": LIVEFEEDS,
    "teams": TEAMS,
    "channels": CHANNELS,
}

# Columns of the labelled post table shared by forum posts and tweets, in order.
POST_COLUMNS = (
    "game_id", "body", "created_utc", "home_team_name", "away_team_name", "subreddit",
    "comment_id", "recent_goal", "recent_penalty", "gname", "date",
)
POSTS = struct(
    ("game_id", S), ("body", S), ("created_utc", TimestampType()), ("home_team_name", S), ("away_team_name", S),
    ("subreddit", S), ("comment_id", S), ("recent_goal", I), ("recent_penalty", I), ("gname", S), ("date", DateType()),
)
