"""Count streams write what changed and nothing else."""

import os

from burstline.schemas import COMMENTS
from burstline.streaming import jobs

DAY = 86400


def land(spark, folder, rows):
    """Comments made up for the test: (id, channel, time)."""
    full = [tuple({"id": i, "subreddit": c, "created_utc": str(t)}.get(f) for f in COMMENTS.fieldNames()) for i, c, t in rows]
    spark.createDataFrame(full, COMMENTS).coalesce(1).write.mode("append").parquet(folder)


def files(folder):
    return {os.path.join(at, f): os.stat(os.path.join(at, f)).st_mtime_ns for at, _, names in os.walk(folder) for f in names if f.endswith(".parquet")}


def test_a_batch_leaves_other_rows_alone(spark, tmp_path):
    landing, out, checkpoint = (str(tmp_path / x) for x in ("landing", "out", "checkpoint"))
    channels = spark.createDataFrame([("a",), ("b",)], "channel string")
    run = lambda: jobs.channel_activity(spark, landing, channels, out, checkpoint)
    land(spark, landing, [("1", "a", 30), ("2", "a", 31), ("3", "b", 30), ("4", "a", DAY), ("5", "x", 30)])
    run()
    before = files(out)
    land(spark, landing, [("6", "a", DAY + 59), ("7", "b", DAY + 60)])
    run()
    after = files(out)
    assert before.items() <= after.items()
    assert all("_day=1970-01-02" in f for f in after.keys() - before.keys())
    got = {(r.subreddit, int(r.minute.timestamp()) // 60): r.posts for r in jobs.current(spark, out, ["subreddit", "minute"]).collect()}
    assert sorted(got.values()) == [1, 1, 2, 2]
    assert [n for (c, _), n in sorted(got.items()) if c == "a"] == [2, 2]
