"""Connected components of large link tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.tables import written


def components(links: DataFrame, folder: str, name: str) -> DataFrame:
    """Smallest reachable id of every id in ``links`` (a, b): one row id, component.

    Each round joins every component to its smallest neighbour, follows that
    one's own choice once, and keeps only links that still cross components, so
    stars end after one round and chains after a logarithmic number. Links and
    labels stay in written tables.
    """
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).where("a != b").distinct()
    open_links = written(both, folder, f"{name}-links-0")
    labels = open_links.select(F.col("a").alias("id")).distinct().withColumn("component", F.col("id"))
    turn = 0
    while not open_links.isEmpty():
        turn += 1
        nearest = written(open_links.groupBy("a").agg(F.min("b").alias("b")).select(
            F.col("a").alias("old"), F.least("a", "b").alias("new")), folder, f"{name}-near-{turn}")
        onward = nearest.select(F.col("old").alias("new"), F.col("new").alias("newer"))
        moves = written(nearest.join(onward, "new", "left").select("old", F.coalesce("newer", "new").alias("new")), folder, f"{name}-moves-{turn}")
        labels = written(labels.join(moves, F.col("component") == F.col("old"), "left").select(
            "id", F.coalesce("new", "component").alias("component")), folder, f"{name}-labels-{turn}")
        for end in ("a", "b"):
            open_links = open_links.join(moves, F.col(end) == F.col("old")).withColumn(end, F.col("new")).drop("old", "new")
        open_links = written(open_links.where("a != b").distinct(), folder, f"{name}-links-{turn}")
    return labels
