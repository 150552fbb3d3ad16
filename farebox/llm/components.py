"""Connected components of links, without bringing any of them to the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from farebox.llm.staging import Staging


def connected_components(links: DataFrame, staging: Staging) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``links`` (``a``, ``b``).

    Each step gives a node the smallest label among its neighbours and then the label
    of its label, so the steps grow with the logarithm of a component's width. A node
    with very many links meets one label row, a join that adaptive execution splits.
    """
    both = staging.store(links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct())
    labels = staging.store(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("other"))
                           .select("node", F.least("node", "other").alias("component")))
    while True:
        near = (both.join(labels.select(F.col("node").alias("b"), "component"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near")))
        above = labels.select(F.col("node").alias("component"), F.col("component").alias("above"))
        step = staging.store(labels.join(near, "node").join(above, "component", "left").select(
            "node", F.least("component", "near", "above").alias("component"),
            (F.least("near", "above") < F.col("component")).alias("moved")))
        changed = not step.where("moved").isEmpty()
        staging.drop(labels)
        labels = step.select("node", "component")
        if not changed:
            return labels
