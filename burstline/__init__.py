"""burstline: find real-world events in timestamped social posts with Spark.

The library reads forum and microblog dumps plus official game feeds, matches
posts to the games they discuss, detects bursts of activity, votes on the bursts
with word lists, merges them into predicted event times and scores the
predictions against the official plays.  Every operator is a function from
DataFrames to DataFrames built on native Spark expressions.
"""

__version__ = "0.1.0"
