"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludus.session import fresh_path
from ludus.sources.tables import write_version


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every node of ``links`` (a, b): the smallest id it reaches.

    Every node takes the smallest label among its neighbours' and then the label
    of its label, which halves distances, so the rounds grow with the logarithm
    of the longest path. All steps are joins and minima; a hub with very many
    links is reduced before the shuffle.
    """
    spark = links.sparkSession
    both = write_version(
        links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(),
        fresh_path(spark, "component-links"),
    )
    labels = both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("m")).select(
        "id", F.least("id", "m").alias("component")
    )
    while True:
        near = (
            both.join(labels.select(F.col("id").alias("b"), "component"), "b")
            .groupBy(F.col("a").alias("id")).agg(F.min("component").alias("near"))
        )
        nearest = labels.join(near, "id").select("id", "component", F.least("component", "near").alias("low"))
        further = labels.select(F.col("id").alias("low"), F.col("component").alias("beyond"))
        step = nearest.join(further, "low").select(
            "id", F.least("low", "beyond").alias("component"), (F.least("low", "beyond") < F.col("component")).alias("moved")
        )
        step = write_version(step, fresh_path(spark, "component-labels"))
        labels = step.select("id", "component")
        if step.where("moved").isEmpty():
            return labels
