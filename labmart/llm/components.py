"""Connected components by local contraction (Łącki, Mirrokni and Włodarczyk, 2018)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labmart.llm.frames import enrich_rows
from labmart.operators.lineage import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return a materialized mapping of each connected ``vertex`` to its ``component``.

    ``edges`` has two vertex columns, and each component is labelled with one of its vertices. Each
    iteration relabels every vertex with the minimum of itself and its neighbours, then drops
    self-loops. With random vertex ids the graph shrinks geometrically, so even a long chain needs
    few iterations. Each iteration is materialized, and no task has to hold a whole component.
    """
    edges = materialize(_normalize_edges(edges), "links")
    parent_mappings = []
    while not parent_mappings or not edges.isEmpty():
        endpoints = edges.selectExpr(
            "stack(2, low, low, high, low) AS (vertex, smaller)"
        )
        parents = materialize(
            endpoints.groupBy("vertex").agg(
                F.min("smaller").alias("parent"), F.count("*").alias("occurrences")
            ),
            "parents",
        )
        for column in edges.columns:
            edges = enrich_rows(edges, F.col(column), parents).withColumn(
                column, F.col("parent")
            )
        edges = materialize(_normalize_edges(edges.drop("parent")), "links")
        parent_mappings.append(parents.select("vertex", "parent"))

    labels = parent_mappings[0].toDF("vertex", "component")
    for parents in parent_mappings[1:]:
        joined_df = enrich_rows(labels, F.col("component"), parents)
        labels = joined_df.select(
            "vertex", F.coalesce("parent", "component").alias("component")
        )
    return materialize(labels, "components") if len(parent_mappings) > 1 else labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.least(*edges.columns).alias("low"), F.greatest(*edges.columns).alias(
        "high"
    )
    return edges.select(*endpoints).filter("low < high").distinct()
