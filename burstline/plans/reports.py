"""Report files for charts: single CSV and JSON-lines files written from the report queries."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

from burstline.operators import lexicon, timeline
from burstline.plans.chain import Chain
from burstline.sources.sinks import export_csv, export_json

MINUTE_ORDER = ("game_id", "event_datetime_minute")


def write_reports(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Top words per label and the 30 s histogram as headerless CSV; the three minute timelines as JSON lines.

    Returns the folder of each report.
    """
    c = Chain(spark, data_dir)
    preds = c.predictions("forum")
    truth = timeline.truth_timeline(c.plays)
    activity = timeline.activity_timeline(c.all_posts, preds)
    paths = {name: os.path.join(out_dir, name) for name in
             ("top_words", "histogram", "truth_timeline", "activity_timeline", "timeline_comparison")}
    export_csv(lexicon.top_words(lexicon.word_counts(c.forum_posts), 100), paths["top_words"])
    export_csv(timeline.activity_histogram(c.forum_posts, 30), paths["histogram"])
    export_json(truth, paths["truth_timeline"], MINUTE_ORDER)
    export_json(activity, paths["activity_timeline"], MINUTE_ORDER)
    export_json(timeline.timeline_comparison(activity, truth), paths["timeline_comparison"], MINUTE_ORDER)
    return paths
