"""Game tables from the official feeds: games, plays, teams and fetch planning."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burstline.config import EXHIBITION_SIDES, GAME_NUMBERS, SEASON_TYPES
from burstline.functions.timefn import iso_instant

GAME_COLUMNS = (
    "game_id", "home_team_id", "home_team_name", "away_team_id", "away_team_name", "start_time", "end_time",
)

PLAY_COLUMNS = (
    "game_id", "event_index", "event_name", "event_datetime", "game_date", "home_team_name",
    "away_team_name", "team_summary", "is_scoring_event", "is_penalty_event",
)


def not_error_payload(df: DataFrame) -> DataFrame:
    """Drop "not found" responses (messageNumber 2); rows without the field stay."""
    return df.where(~F.col("messageNumber").eqNullSafe(2))


def games_from_linescores(linescores: DataFrame) -> DataFrame:
    """One game per id with both teams and the UTC start and end of play.

    Start is the first period's start, end the last period's end.  Lines with a
    missing key, no periods or an unfinished last period are dropped.  When a
    game id has several usable lines, the one with the latest end, then the
    latest start, wins.
    """
    first = F.try_element_at(F.col("periods"), F.lit(1))
    last = F.try_element_at(F.col("periods"), F.lit(-1))
    lines = not_error_payload(linescores).select(
        F.col("gameID").alias("game_id"),
        F.col("teams.home.team.id").alias("home_team_id"),
        F.col("teams.home.team.name").alias("home_team_name"),
        F.col("teams.away.team.id").alias("away_team_id"),
        F.col("teams.away.team.name").alias("away_team_name"),
        iso_instant(first["startTime"]).alias("start_time"),
        iso_instant(last["endTime"]).alias("end_time"),
    ).dropna()
    pick = F.struct("end_time", "start_time", "home_team_id", "home_team_name", "away_team_id", "away_team_name")
    return (
        lines.groupBy("game_id")
        .agg(F.max_by(F.struct(*GAME_COLUMNS[1:]), pick).alias("g"))
        .select("game_id", "g.*")
    )


def drop_exhibition_games(games: DataFrame, sides: Iterable[str] = EXHIBITION_SIDES) -> DataFrame:
    """Drop all-star games: an exhibition home side, or a home side equal to the away side."""
    return games.where(
        ~F.col("home_team_name").isin(list(sides)) & (F.col("home_team_name") != F.col("away_team_name"))
    )


def filter_season_type(games: DataFrame, code: str = "02") -> DataFrame:
    """Games whose id holds the season-type code in characters 5-6."""
    return games.where(F.substring("game_id", 5, 2) == F.lit(code))


def plays_from_livefeeds(livefeeds: DataFrame) -> DataFrame:
    """One row per play of each game's live feed, flagging scoring and penalty plays.

    When a game has several documents, the one with the most plays wins, ties
    going to the latest final play time.
    """
    plays = F.col("liveData.plays.allPlays")
    n_plays = F.coalesce(F.size(plays), F.lit(0))
    last_time = iso_instant(F.try_element_at(plays, F.lit(-1))["about"]["dateTime"])
    docs = (
        livefeeds.groupBy("gamePk")
        .agg(F.max_by(F.struct("gameData", "liveData"), F.struct(n_plays, last_time)).alias("d"))
        .select("gamePk", "d.*")
    )
    home = F.col("gameData.teams.home.name")
    away = F.col("gameData.teams.away.name")
    exploded = docs.select(
        F.col("gamePk").cast("string").alias("game_id"),
        F.try_to_date(F.substring("gameData.datetime.dateTime", 1, 10), "yyyy-MM-dd").alias("game_date"),
        home.alias("home_team_name"),
        away.alias("away_team_name"),
        F.col("liveData.plays.scoringPlays").alias("scoring"),
        F.col("liveData.plays.penaltyPlays").alias("penalty"),
        F.posexplode(plays).alias("event_index", "play"),
    )
    idx = F.col("event_index")
    return exploded.select(
        "game_id",
        idx.cast("int").alias("event_index"),
        F.col("play.result.event").alias("event_name"),
        iso_instant(F.col("play.about.dateTime")).alias("event_datetime"),
        "game_date",
        "home_team_name",
        "away_team_name",
        F.translate(F.concat(F.col("home_team_name"), F.lit("_v_"), F.col("away_team_name")), " ", "-").alias("team_summary"),
        F.coalesce(F.array_contains("scoring", idx), F.lit(False)).alias("is_scoring_event"),
        F.coalesce(F.array_contains("penalty", idx), F.lit(False)).alias("is_penalty_event"),
    )


def team_directory(teams: DataFrame) -> DataFrame:
    return teams.select(
        F.col("id").alias("team_id"),
        F.col("name").alias("full_name"),
        F.col("teamName").alias("nickname"),
        "abbreviation",
    )


def landed_game_ids(linescores: DataFrame) -> DataFrame:
    """Game ids already fetched successfully."""
    return (
        not_error_payload(linescores)
        .where(F.col("gameID").isNotNull())
        .select(F.col("gameID").alias("game_id"))
        .distinct()
    )


def candidate_game_ids(spark: SparkSession, years: Iterable[int]) -> DataFrame:
    """Every possible game id of the given years: year, season type, game number."""
    lo, hi = GAME_NUMBERS
    years_df = spark.createDataFrame([(int(y),) for y in years], "year int")
    return (
        years_df.select("year", F.explode(F.array(*[F.lit(t) for t in SEASON_TYPES])).alias("type"))
        .select("year", "type", F.explode(F.sequence(F.lit(lo), F.lit(hi))).alias("n"))
        .select("year", F.format_string("%04d%s%04d", "year", "type", "n").alias("game_id"))
    )


def livefeed_fetch_list(spark: SparkSession, linescores: DataFrame, livefeeds: DataFrame,
                        years: Iterable[int] = (2020, 2021)) -> DataFrame:
    """Game ids whose live feed is still missing.

    Per year, the landed linescore ids, or every candidate id when that year has
    none; minus ids already present as a live feed.
    """
    years = [int(y) for y in years]
    years_df = spark.createDataFrame([(y,) for y in years], "year int")
    landed = landed_game_ids(linescores).withColumn("year", F.substring("game_id", 1, 4).try_cast("int"))
    landed = landed.join(F.broadcast(years_df), ["year"], "left_semi").where(
        F.startswith(F.col("game_id"), F.col("year").cast("string"))
    )
    empty_years = years_df.join(landed.select("year").distinct(), ["year"], "left_anti")
    candidates = candidate_game_ids(spark, years).join(empty_years, ["year"], "left_semi")
    wanted = landed.select("game_id").unionByName(candidates.select("game_id"))
    fetched = livefeeds.select(F.col("gamePk").cast("string").alias("game_id")).distinct()
    return wanted.join(fetched, ["game_id"], "left_anti").distinct()


def linescore_audit(linescores: DataFrame) -> DataFrame:
    """Status of every fetched linescore line, counted per game id."""
    periods = F.col("periods")
    first = F.try_element_at(periods, F.lit(1))
    last = F.try_element_at(periods, F.lit(-1))
    incomplete = (
        F.col("gameID").isNull()
        | F.col("teams.home.team.id").isNull() | F.col("teams.home.team.name").isNull()
        | F.col("teams.away.team.id").isNull() | F.col("teams.away.team.name").isNull()
        | first["startTime"].isNull()
    )
    status = (
        F.when(F.col("messageNumber").eqNullSafe(2), "not_found")
        .when(periods.isNull() | (F.size(periods) == 0), "no_periods")
        .when(last["endTime"].isNull(), "in_progress")
        .when(incomplete, "incomplete")
        .otherwise("ok")
    )
    return (
        linescores.select(F.col("gameID").alias("game_id"), status.alias("status"))
        .groupBy("game_id", "status")
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def tweet_search_plan(games: DataFrame, teams: DataFrame) -> DataFrame:
    """Keyword search per regular-season game: team phrases, date range, landing file stem.

    ``teams`` is the fixed 32-row league table, so it is broadcast.
    """
    t = F.broadcast(teams.select("id", "name", "teamName"))
    home = t.select(F.col("id").alias("home_team_id"), F.col("name").alias("h_name"), F.col("teamName").alias("h_nick"))
    away = t.select(F.col("id").alias("away_team_id"), F.col("name").alias("a_name"), F.col("teamName").alias("a_nick"))
    reg = filter_season_type(games).join(home, ["home_team_id"]).join(away, ["away_team_id"])

    def quoted(c):
        return F.concat(F.lit('"'), F.col(c), F.lit('"'))

    return reg.select(
        "game_id",
        F.concat_ws(" OR ", quoted("h_name"), quoted("h_nick"), quoted("a_name"), quoted("a_nick")).alias("keywords"),
        F.date_sub(F.to_date("start_time"), 1).alias("since"),
        F.date_add(F.to_date("end_time"), 2).alias("until"),
        F.translate(
            F.concat(F.col("h_name"), F.lit("_v_"), F.col("a_name"), F.lit("_"),
                     F.date_format("start_time", "yyyy-MM-dd"), F.lit("_"), F.col("game_id")),
            " ", "_",
        ).alias("file_stem"),
    )


def pending_searches(plan: DataFrame, tweets: DataFrame) -> DataFrame:
    """Planned searches whose landing file has not arrived."""
    landed = tweets.select(F.col("source_file")).distinct()
    return plan.join(
        landed, F.concat(F.lit("Finished_"), plan["file_stem"], F.lit(".json")) == landed["source_file"], "left_anti"
    )


def goal_lists(plays: DataFrame) -> DataFrame:
    """Per game, sorted epoch seconds of its goals and of its penalties."""
    t = F.unix_seconds("event_datetime")
    return plays.groupBy("game_id").agg(
        F.sort_array(F.collect_list(F.when(F.col("event_name") == "Goal", t))).alias("goal_times"),
        F.sort_array(F.collect_list(F.when(F.col("event_name") == "Penalty", t))).alias("penalty_times"),
    )
