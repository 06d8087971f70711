"""Density clustering jobs: exact DBSCAN over the wide point matrix and over
the shared embedding vectors, with neighbour counts and cluster sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.sql import types as T

from tidewater.ml.dbscan import DbscanResult, complete_points, dbscan, dbscan_store, neighbor_counts
from tidewater.session import fresh_work_dir
from tidewater.sources.tables import read_table
from tidewater.sources.text import read_float_matrix

POINT_EPS, POINT_MIN_SAMPLES = 3.0, 2
EMBEDDING_EPS, EMBEDDING_MIN_SAMPLES = 1.1, 2


def feature_columns(df: DataFrame, ncols: int | None = None) -> list[str]:
    """``feature_i`` columns in index order, the first ``ncols`` when given."""
    cols = sorted((c for c in df.columns if c.startswith("feature_")), key=lambda c: int(c[8:]))
    return cols[:ncols] if ncols else cols


def _point_inputs(spark: SparkSession, root: str, ncols: int | None):
    table = read_table(spark, root, "cluster_points")
    feats = feature_columns(table, ncols)
    points = complete_points(table, "point_id", F.array(*[F.col(c).cast("double") for c in feats]))
    return table, points, len(feats)


def cluster_matrix(spark: SparkSession, root: str, eps: float = POINT_EPS,
                   min_samples: int = POINT_MIN_SAMPLES, ncols: int | None = None) -> DbscanResult:
    """Load the point matrix (first ``ncols`` features) and cluster it."""
    table, points, dims = _point_inputs(spark, root, ncols)
    store = dbscan_store(spark, "point-dbscan", {"eps": eps, "ncols": dims}, table)
    return dbscan(points, eps, min_samples, store, dims)


def cluster_matrix_file(spark: SparkSession, path: str, ncols: int | None = None,
                        eps: float = POINT_EPS, min_samples: int = POINT_MIN_SAMPLES,
                        sep: str = ",", id_col: str | None = None,
                        work_dir: str | None = None) -> DbscanResult:
    """Cluster a headered numeric text file (every column read as double).

    With no ``id_col``, ids are assigned once and the numbered points are
    written under ``work_dir`` (a fresh folder in the checkpoint root by
    default), so the ids - and therefore cluster names - stay fixed even if
    a task is retried.
    """
    keys = {id_col: T.LongType()} if id_col else None
    matrix = read_float_matrix(spark, path, sep=sep, dtype=T.DoubleType(), keys=keys)
    feats = feature_columns(matrix, ncols) or [c for c in matrix.columns if c != id_col][:ncols]
    if id_col is None:
        numbered = matrix.select(F.monotonically_increasing_id().alias("__id"), *feats)
        folder = work_dir or fresh_work_dir(spark, "numbered-points")
        numbered.write.mode("errorifexists").parquet(folder)
        matrix, id_col = spark.read.parquet(folder), "__id"
    points = complete_points(matrix, id_col, F.array(*[F.col(c) for c in feats]))
    store = dbscan_store(spark, "matrix-dbscan", {"eps": eps, "ncols": len(feats)}, matrix)
    return dbscan(points, eps, min_samples, store, len(feats))


def point_density_clusters(spark: SparkSession, root: str, eps: float = POINT_EPS,
                           min_samples: int = POINT_MIN_SAMPLES) -> DataFrame:
    """Cluster id (-1 for noise) and core flag of every point with no missing feature."""
    labels = cluster_matrix(spark, root, eps, min_samples).labels
    return labels.select(F.col("id").alias("point_id"), "cluster", "is_core")


def point_clusters_with_borders(spark: SparkSession, root: str) -> DataFrame:
    """Clusters at a small radius and four neighbours, where some points lie on a cluster's border."""
    return point_density_clusters(spark, root, eps=1.8, min_samples=4)


def point_neighbor_counts(spark: SparkSession, root: str, eps: float = POINT_EPS) -> DataFrame:
    """Number of points within eps of each point, itself included."""
    table, points, dims = _point_inputs(spark, root, None)
    store = dbscan_store(spark, "point-dbscan", {"eps": eps, "ncols": dims}, table)
    _, _, counts = neighbor_counts(points, eps, store, dims)
    return counts.select(F.col("id").alias("point_id"), "neighbors")


def cluster_summary(labels: DataFrame) -> DataFrame:
    """Points, core points and border points per cluster, noise as cluster -1."""
    return (labels.groupBy("cluster")
            .agg(F.count(F.lit(1)).alias("points"), F.count_if("is_core").alias("core"))
            .withColumn("border", F.when(F.col("cluster") == -1, F.lit(0).cast("long"))
                        .otherwise(F.col("points") - F.col("core"))))


def point_cluster_summary(spark: SparkSession, root: str, eps: float = POINT_EPS,
                          min_samples: int = POINT_MIN_SAMPLES) -> DataFrame:
    """Size of each density cluster with its core and border counts, plus the noise count."""
    return cluster_summary(cluster_matrix(spark, root, eps, min_samples).labels)


def embedding_density_clusters(spark: SparkSession, root: str, eps: float = EMBEDDING_EPS,
                               min_samples: int = EMBEDDING_MIN_SAMPLES) -> DataFrame:
    """DBSCAN over the embedding vectors (as doubles) with radius ``eps``."""
    table = read_table(spark, root, "embeddings")
    points = complete_points(table, "vec_id", F.col("embedding"))
    lo, hi = points.agg(F.min(F.size("v")), F.max(F.size("v"))).first()
    if lo != hi:
        raise ValueError(f"embedding vectors differ in length ({lo} to {hi})")
    store = dbscan_store(spark, "embedding-dbscan", {"eps": eps, "dims": hi}, table)
    labels = dbscan(points, eps, min_samples, store, int(hi or 0)).labels
    return labels.select(F.col("id").alias("vec_id"), "cluster", "is_core")


def _dbscan_sql(points_sql: str, dist_sql: str, eps: float, min_samples: int, id_name: str,
                summary: bool = False, counts_only: bool = False) -> str:
    """Brute-force DBSCAN in SQL: all pairs, then core reachability by recursion."""
    body = f"""
WITH RECURSIVE pts AS ({points_sql}),
pairs AS (SELECT a.id AS a, b.id AS b FROM pts a JOIN pts b ON {dist_sql} <= {eps * eps!r}),
counts AS (SELECT a AS id, count(*) AS n FROM pairs GROUP BY a),
core AS (SELECT id FROM counts WHERE n >= {min_samples}),
core_edges AS (SELECT p.a, p.b FROM pairs p JOIN core c1 ON p.a = c1.id JOIN core c2 ON p.b = c2.id),
reach(id, r) AS (SELECT id, id FROM core
                 UNION SELECT e.b, reach.r FROM reach JOIN core_edges e ON e.a = reach.id),
core_cluster AS (SELECT id, min(r) AS cluster FROM reach GROUP BY id),
border AS (SELECT p.a AS id, min(cc.cluster) AS cluster FROM pairs p
           JOIN core_cluster cc ON p.b = cc.id
           WHERE p.a NOT IN (SELECT id FROM core) GROUP BY p.a),
labels AS (SELECT c.id, coalesce(cc.cluster, b.cluster, -1) AS cluster,
                  c.id IN (SELECT id FROM core) AS is_core
           FROM counts c LEFT JOIN core_cluster cc ON c.id = cc.id LEFT JOIN border b ON c.id = b.id)
"""
    if counts_only:
        return body + f"SELECT id AS {id_name}, n AS neighbors FROM counts"
    if summary:
        return body + """SELECT cluster, count(*) AS points, count(*) FILTER (WHERE is_core) AS core,
       CASE WHEN cluster = -1 THEN 0 ELSE count(*) - count(*) FILTER (WHERE is_core) END AS border
FROM labels GROUP BY cluster"""
    return body + f"SELECT id AS {id_name}, CAST(cluster AS BIGINT) AS cluster, is_core FROM labels"


_POINT_FEATURES = [f"feature_{i}" for i in range(32)]
_POINTS_SQL = ("SELECT point_id AS id, " + ", ".join(_POINT_FEATURES) + " FROM cluster_points WHERE "
               + " AND ".join(f"{c} IS NOT NULL" for c in _POINT_FEATURES))
_POINT_DIST = " + ".join(f"(a.{c} - b.{c}) * (a.{c} - b.{c})" for c in _POINT_FEATURES)

POINT_DENSITY_CLUSTERS_SQL = _dbscan_sql(_POINTS_SQL, _POINT_DIST, POINT_EPS, POINT_MIN_SAMPLES,
                                         "point_id")
POINT_NEIGHBOR_COUNTS_SQL = _dbscan_sql(_POINTS_SQL, _POINT_DIST, POINT_EPS, POINT_MIN_SAMPLES,
                                        "point_id", counts_only=True)
POINT_CLUSTER_SUMMARY_SQL = _dbscan_sql(_POINTS_SQL, _POINT_DIST, POINT_EPS, POINT_MIN_SAMPLES,
                                        "point_id", summary=True)

_EMBEDDING_DIMS = 64
_EMB_SQL = ("SELECT vec_id AS id, CAST(embedding AS DOUBLE[]) AS v FROM embeddings "
            "WHERE embedding IS NOT NULL AND list_count(embedding) = len(embedding)")
_EMB_DIST = " + ".join(f"(a.v[{i}] - b.v[{i}]) * (a.v[{i}] - b.v[{i}])"
                       for i in range(1, _EMBEDDING_DIMS + 1))
EMBEDDING_DENSITY_CLUSTERS_SQL = _dbscan_sql(_EMB_SQL, _EMB_DIST, EMBEDDING_EPS,
                                             EMBEDDING_MIN_SAMPLES, "vec_id")
