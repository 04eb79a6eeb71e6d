"""Stored tables: merged comments, games reworked after late dumps, quarantined rows, written jobs."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from burstline.config import DetectorConfig
from burstline.operators import forum, tweets
from burstline.plans import queries
from burstline.plans.chain import Chain
from burstline.plans.maintained import GameTables
from burstline.sources.sinks import written


def rows(df) -> Counter:
    return Counter(map(str, df.collect()))


def files(folder: str) -> set[str]:
    return {os.path.join(d, f) for d, _, names in os.walk(folder) for f in names if f.endswith(".parquet")}


def test_merged_comments_do_not_depend_on_dumps(spark, sf001, tmp_path):
    comments = Chain(spark, sf001).raw.comments()
    best = rows(forum.latest_crawls(comments))
    table = queries.comment_table(spark, str(tmp_path))
    assert table.read().count() == 0
    for dump in reversed(comments.randomSplit([0.5, 0.3, 0.2], seed=3)):
        table.add(dump)
    assert rows(table.read()) == best and sum(best.values()) == comments.select("id").distinct().count()
    before = table.read().inputFiles()
    table.add(comments.limit(0))
    assert table.read().inputFiles() == before
    table.add(comments.where("id is not null").limit(3))
    assert rows(table.read()) == best and set(before) & set(table.read().inputFiles())


def test_a_stopped_merge_leaves_the_table_as_it_was(spark, sf001, tmp_path):
    comments = Chain(spark, sf001).raw.comments()
    table = queries.comment_table(spark, str(tmp_path))
    table.add(comments.where("score > 3"))
    before, history = rows(table.read()), files(f"{tmp_path}/history")
    table.add(comments)
    after = rows(table.read())
    for name in files(f"{tmp_path}/history") - history:  # as if the merge had stopped before its last step
        os.remove(name)
    assert rows(table.read()) == before != after
    table.add(comments)
    assert rows(table.read()) == after


@pytest.mark.parametrize("cutoff", [queries.LATE_CRAWL, 1638000000])
def test_late_dump_equals_a_full_run_and_leaves_other_games_alone(spark, sf001, tmp_path, cutoff):
    c = Chain(spark, sf001)
    comments, out = c.raw.comments(), str(tmp_path)
    late = F.coalesce(F.col("retrieved_on") >= cutoff, F.lit(True))
    tables = GameTables(c, out, DetectorConfig())
    tables.add(comments.where(~late), 1)
    stored = {game: files(f"{out}/forum_posts/game_id={game}") for game in [r.game_id for r in c.games.select("game_id").collect()]}
    tables.add(comments.where(late), 2)
    touched = {r.game_id for r in spark.read.parquet(f"{out}/touched").where("batch = 2").select(F.col("game_id").cast("string")).collect()}
    for game, names in stored.items():
        assert game in touched or files(f"{out}/forum_posts/game_id={game}") == names

    def check():
        for name, full in (("forum_posts", c.forum_posts), ("predictions", c.predictions()), ("scores", c.scores())):
            assert rows(tables.read(name).select(*full.columns)) == rows(full)

    check()
    GameTables(c, out, DetectorConfig()).add(comments.where(late), 2)
    check()


def test_late_dump_report(spark, sf001):
    got = {r.game_id: r for r in queries.late_dump_refresh(spark, sf001).collect()}
    first = Chain(spark, sf001)
    first.use("matched_comments", forum.comments_in_games(
        forum.filter_channels(first.raw.comments().where(F.col("retrieved_on") < queries.LATE_CRAWL), first.raw.channels()),
        first.threads, first.raw.channels(), first.raw.teams(), first.games))
    counts = [Counter(r.game_id for r in c.forum_posts.select("game_id").collect()) for c in (first, Chain(spark, sf001))]
    goals = [{g: sorted(r.goal_time for r in found if r.game_id == g) for g in counts[1]} for found in
             (c.predictions().collect() for c in (first, Chain(spark, sf001)))]
    assert {g: (r.posts_before, r.posts_after, r.goals_before, r.goals_after) for g, r in got.items()} == {
        g: (counts[0][g], n, goals[0][g], goals[1][g]) for g, n in counts[1].items() if counts[0][g] != n}


def test_validation_routes_every_row_to_one_table(spark, sf001, tmp_path):
    c = Chain(spark, sf001)
    bad = queries.comment_validation(spark, sf001, str(tmp_path / "comments"))
    good = spark.read.parquet(str(tmp_path / "comments" / "table=good"))
    quarantine = spark.read.parquet(str(tmp_path / "comments" / "table=quarantine"))
    columns = c.raw.comments().columns
    assert rows(good.select(columns).union(quarantine.select(columns))) == rows(c.raw.comments())
    assert bad.count() == quarantine.select(F.sum(F.size("reasons"))).first()[0] and good.where("body is null").count() == 0


def test_written_tables_replace_only_their_partitions(spark, tmp_path):
    path = str(tmp_path)
    df = spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], "k string, v int")
    assert rows(written(df, path, ("k",))) == rows(df)
    assert rows(written(df.where("k = 'a'"), path, ("k",))) == rows(df)
    assert written(df.limit(0), f"{path}/empty").columns == ["k", "v"]


def test_phrases_stand_free(spark):
    text = spark.createDataFrame([("Go ST. Low Stags! stag",), ("st low",), (None,), ("mont-é",)], "t string")
    runs = [set(r.r) for r in text.select(tweets.word_runs(F.col("t"), 3).alias("r")).collect()]
    assert {"st. low stags", "stags", "low"} <= runs[0] and "st. low" not in runs[1] and "mont-é" in runs[3] and "mont" in runs[3]
    assert "sta" not in runs[0]


def test_archive_posts_keep_the_smallest_text(spark):
    at = "timestamp'2021-01-01 10:00:{}'".format
    games = spark.sql(f"select 'g' game_id, 'H' home_team_name, 'A' away_team_name, {at('00')} start_time, {at('50')} end_time")
    plays = spark.sql(f"select 'g' game_id, 'Goal' event_name, {at('05')} event_datetime, true is_scoring_event, false is_penalty_event")
    matched = spark.sql(f"select 'g' game_id, 1L tweet_id, {at('10')} created_utc union all select 'g', 2L, {at('55')}")
    texts = spark.createDataFrame([(1, "b"), (1, "a"), (2, "c")], "id long, tweet string")  # made-up tweets
    got = tweets.archive_tweet_posts(matched, texts, games, plays).collect()
    assert [(r.comment_id, r.body, r.recent_goal, r.recent_penalty, r.gname) for r in got] == [("1", "a", 1, 0, "A_at_H")]


def test_schema_file_and_ordered_export(spark, tmp_path):
    from burstline.sources.readers import read_json_schema_file
    from burstline.sources.sinks import export_json
    df = spark.range(2000).select((F.col("id") * 7919 % 2000).alias("k"), F.lit("x").alias("v")).repartition(5)
    export_json(df, str(tmp_path / "report"), ["k"])
    (tmp_path / "schema.json").write_text(df.schema.json())
    back = read_json_schema_file(spark, str(tmp_path / "report"), str(tmp_path / "schema.json"))
    assert back.dtypes == df.dtypes and [r.k for r in back.coalesce(1).collect()] == list(range(2000))
    assert len(list((tmp_path / "report").glob("part-*"))) == 1
