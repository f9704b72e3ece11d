"""Cluster pages into link roles such as stubs, lists and highly cited pages."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.operators.graph import Graph, with_degrees, build_undirected_pairs
from linkloom.plans.lineage import checkpoint, materialize_with_size
from linkloom.plans.ordering import number_rows
from linkloom.plans.settings import choose_partition_count
from linkloom.plans.skew import lookup_join

_DEGREE_COLUMNS = ["in_degree", "out_degree", "mutual"]


def cluster_link_roles(graph: Graph, num_clusters: int = 6) -> DataFrame:
    """Run k-means on log-scaled degrees and return (page, in_degree, out_degree, mutual, cluster).

    Most pages share their degrees with many others, so only distinct points are clustered, weighted by
    page count. This optimises the same objective on a much smaller table.
    """
    pages = checkpoint(
        with_degrees(graph.vertices.frame, build_undirected_pairs(graph.links))
    )
    points = number_rows(
        pages.groupBy(*_DEGREE_COLUMNS).count(), _DEGREE_COLUMNS, "point"
    )
    if points.rows <= num_clusters:
        assignments = points.frame.withColumn("cluster", F.col("point").cast("int"))
    else:
        vectors = checkpoint(
            points.frame.repartition(
                choose_partition_count(pages.sparkSession, points.rows), "point"
            )
            .sortWithinPartitions("point")
            .withColumn(
                "features", array_to_vector(F.array(*map(F.log1p, _DEGREE_COLUMNS)))
            )
        )
        kmeans = KMeans(
            k=num_clusters,
            weightCol="count",
            predictionCol="cluster",
            maxIter=30,
            tol=0.005,
            seed=0,
        )
        assignments = _fill_empty_clusters(
            checkpoint(kmeans.fit(vectors).transform(vectors).drop("features")),
            num_clusters,
        )
    roles = materialize_with_size(assignments.select(*_DEGREE_COLUMNS, "cluster"))
    return lookup_join(pages, roles, _DEGREE_COLUMNS).select(
        "page", *_DEGREE_COLUMNS, "cluster"
    )


def _fill_empty_clusters(assignments: DataFrame, num_clusters: int) -> DataFrame:
    """Fill each empty cluster by reassigning one point from the cluster with the most points."""
    while True:
        cluster_stats = (
            assignments.groupBy("cluster")
            .agg(F.count("*").alias("points"), F.max("point").alias("last"))
            .collect()
        )
        empty_clusters = set(range(num_clusters)) - {
            row.cluster for row in cluster_stats
        }
        if not empty_clusters:
            return assignments
        point_to_move = max(cluster_stats, key=lambda row: (row.points, row.last)).last
        assignments = assignments.withColumn(
            "cluster",
            F.expr(f"if(point = {point_to_move}, {min(empty_clusters)}, cluster)"),
        )
