"""Connected components of a table of links, as repeated Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burstline.sources.scratch import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); component is the smallest node reachable.

    Each pass hangs a node's larger neighbours, then its smaller ones, on its
    smallest neighbour, until every component is a star.  Links only move, so
    their number never grows, and no component is gathered in one place.  Links
    with a null end and self-links are ignored; repeated links count once.
    """
    edges = stored(links.select("a", "b").where("a <> b")
                   .select(F.greatest("a", "b").alias("v"), F.least("a", "b").alias("u")).distinct(), "links")
    before = None
    while (mark := _fingerprint(edges)) != before:
        before = mark
        edges = stored(_to_smaller(_to_larger(edges)), "links")
    stars = edges.select(F.col("v").alias("node"), F.col("u").alias("component"))
    return stars.union(edges.select("u", "u").distinct())


def relabel(labels: DataFrame, links: DataFrame) -> DataFrame:
    """Labels (rep, component) after joining the components that the confirmed links connect."""
    a, b = (labels.select(F.col("rep").alias(c), F.col("component").alias(f"of_{c}")) for c in "ab")
    moved = connected_components(links.join(a, "a").join(b, "b").select(F.col("of_a").alias("a"), F.col("of_b").alias("b")))
    return stored(
        labels.join(moved.toDF("component", "to"), "component", "left")
        .select("rep", F.coalesce("to", "component").alias("component")), "labels")


def _fingerprint(edges: DataFrame):
    h = F.xxhash64("u", "v")
    return tuple(edges.agg(F.count("*"), F.sum(h.bitwiseAND(0xFFFFFFFF)), F.bit_xor(h)).first())


def _to_larger(edges: DataFrame) -> DataFrame:
    """Every neighbour larger than a node hangs on the smallest of the node and its neighbours."""
    both = edges.select(F.col("u").alias("x"), F.col("v").alias("y")).union(edges.select("v", "u"))
    low = both.groupBy("x").agg(F.min("y").alias("m")).select("x", F.least("x", "m").alias("m"))
    return both.where("y > x").join(low, "x").select(F.col("y").alias("v"), F.col("m").alias("u")).distinct()


def _to_smaller(edges: DataFrame) -> DataFrame:
    """A node and its smaller neighbours hang on the smallest of them."""
    low = edges.groupBy("v").agg(F.min("u").alias("m"))
    moved = edges.join(low, "v").where("u <> m").select(F.col("u").alias("v"), F.col("m").alias("u"))
    return moved.union(low.select("v", F.col("m").alias("u"))).distinct()
