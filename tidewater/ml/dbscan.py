"""Exact DBSCAN (Ester et al., 1996) as Spark jobs.

Definitions: the neighbours of p are the points within Euclidean distance
``eps`` (inclusive), p itself included; p is *core* with at least
``min_samples`` neighbours; clusters are the connected components of cores
linked by core-core neighbour pairs, named by their smallest core id; a
non-core point with a core neighbour is *border* and takes the smallest
cluster id among its core neighbours; every other point is noise (-1).

How the work is spread
----------------------
1. Cells.  The ``grid_dims`` coordinates along which most points are spread
   widest are cut into cells of a width of at least ``eps`` (widened while
   cells are nearly empty); two points within ``eps`` differ by at
   most one cell in every gridded coordinate, so only neighbouring cells are
   compared and no true pair is missed.  When ``eps`` exceeds a coordinate's
   spread the grid prunes little, and the work is the all-pairs comparison it
   has to be - distributed, but quadratic.
2. Blocks.  Cells with many points are split by a hash of the point id.  Blocks
   grow with the table, so crowded cells add about ``BLOCKS`` of them at most and
   a point is sent to a bounded number of groups, however many points there are.
   Only memory limits them (``BLOCK_BYTES``).  Each pair of neighbouring blocks is
   compared once; a block's partners are numbered into chunks of about a block.
3. Grouped passes.  One group holds a block's points and those of one chunk of its
   partners, and is compared in NumPy from Arrow buffers.  Passes never emit
   point pairs: (a) neighbour counts,
   (b) for core points, the smallest id of their local component within the
   group (edges to it keep every component connected), (c) for border
   candidates, the smallest cluster among core neighbours.
4. Components of the core graph by large-star/small-star rounds, each round
   written to the checkpoint folder so a stopped run resumes.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.ml.components import connected_components
from tidewater.rounds import RoundStore, run_key
from tidewater.session import DEFAULT_BROADCAST_ROWS, broadcast_if_small

ALGORITHM_VERSION = "dbscan-blocks-7"
NOISE = -1
# Distances that are computed at once: few enough to stay in a core's cache.
CHUNK_ELEMENTS = 1 << 18
# Crowded cells are split into about so many blocks, of so many bytes of coordinates at most.
BLOCKS, BLOCK_BYTES = 24, 32 << 20
# Groups of a pass are dealt to so many tasks at most.
MOST_TASKS = 1000
# Cell widths that are tried: eps, twice eps, and so on.
WIDTHS = 24


@dataclass
class DbscanResult:
    labels: DataFrame          # id, cluster, is_core
    neighbor_counts: DataFrame  # id, neighbors


def complete_points(df: DataFrame, id_col: str, vector: Column) -> DataFrame:
    """``(id, v)`` rows with a non-null vector free of null elements."""
    v = vector.cast(T.ArrayType(T.DoubleType()))
    return (df.select(F.col(id_col).cast("long").alias("id"), v.alias("v"))
            .where(F.col("v").isNotNull() & F.forall("v", lambda x: x.isNotNull())))


def _grid(points: DataFrame, eps: float, grid_dims: int, dims: int,
          block_size: int) -> tuple[list[int], float]:
    """The ``grid_dims`` coordinates along which most points are spread widest, and a cell width.

    Any width of at least ``eps`` keeps every neighbour pair within adjacent
    cells.  ``eps`` is doubled until the points occupy few enough cells for
    about half a block in each, so groups are few.  Far points occupy a cell
    each and hardly change the count, so they do not widen the cells of the rest.
    """
    if grid_dims <= 0:
        return [], float(eps)
    per_dim = (points.select(F.posexplode("v").alias("i", "x"))
               .groupBy("i").agg(F.count(F.lit(1)).alias("n"), F.percentile_approx("x", [0.05, 0.95]).alias("q"),
                                 F.var_pop("x").alias("var"))
               .collect())
    ranked = sorted(((r.q[1] - r.q[0], r["var"] or 0.0, r.i) for r in per_dim), reverse=True)[:grid_dims]
    grid = sorted(i for _, _, i in ranked)
    if not grid:
        return [], float(eps)
    widths = [float(eps) * 2.0 ** k for k in range(WIDTHS)]
    occupied = points.agg(*[F.approx_count_distinct(_cell(grid, w)).alias(f"w{k}")
                            for k, w in enumerate(widths)]).first()
    most = max(1.0, max(r.n for r in per_dim) / max(1.0, block_size / 2))
    return grid, next((w for w, cells in zip(widths, occupied) if cells <= most), widths[-1])


def _cell(grid: list[int], width: float) -> Column:
    """The cell of a point, as whole numbers along the gridded coordinates."""
    return F.array(*[F.floor(F.col("v")[i] / F.lit(width)).cast("long") for i in grid])


def _blocked(points: DataFrame, width: float, grid: list[int], size: int,
             max_broadcast_rows: int) -> tuple[DataFrame, DataFrame]:
    """Points with their (cell, block) and the table of blocks with about how many points each has."""
    width = width * (1 + 1e-9)
    cell = _cell(grid, width) if grid else F.array().cast("array<long>")
    with_cell = points.withColumn("cell", cell)
    counts = with_cell.groupBy("cell").agg(F.count(F.lit(1)).alias("n")) \
        .withColumn("nblocks", F.ceil(F.col("n") / F.lit(size)).cast("int"))
    sizes = broadcast_if_small(counts.select("cell", "nblocks"), max_broadcast_rows)
    blocked = with_cell.join(sizes, "cell").withColumn(
        "block", F.pmod(F.xxhash64("id"), F.col("nblocks")).cast("int")).drop("nblocks")
    blocks = counts.select("cell", F.explode(F.sequence(F.lit(0), F.col("nblocks") - 1)).alias("block"),
                           (F.col("n") / F.col("nblocks")).alias("points"))
    return blocked, blocks


def _block_pairs(blocks: DataFrame, grid: list[int], size: int) -> DataFrame:
    """Each pair of blocks in neighbouring cells once, and each block with itself.

    The B blocks of an A block are numbered into chunks of about ``size`` points; A is in its own chunk 0.
    """
    offsets = [list(o) for o in itertools.product((-1, 0, 1), repeat=len(grid))]
    shifted = blocks.select(
        F.col("cell").alias("a_cell"), F.col("block").alias("a_block"),
        F.explode(F.array(*[F.array(*[F.lit(x) for x in o]) if o else F.array().cast("array<long>")
                            for o in offsets])).alias("off"))
    shifted = shifted.withColumn(
        "b_cell", F.zip_with("a_cell", "off", lambda c, o: c + o) if grid else F.col("a_cell"))
    other = blocks.select(F.col("cell").alias("b_cell"), F.col("block").alias("b_block"), "points")
    pairs = shifted.join(other, "b_cell").where(
        (F.col("a_cell") < F.col("b_cell")) | ((F.col("a_cell") == F.col("b_cell")) & (F.col("a_block") <= F.col("b_block"))))
    before = F.sum("points").over(Window.partitionBy("a_cell", "a_block").orderBy("b_cell", "b_block")) - F.col("points")
    return pairs.select("a_cell", "a_block", "b_cell", "b_block", F.floor(before / size).cast("int").alias("chunk"))


GROUP = ["a_cell", "a_block", "chunk"]


def _grouped(points: DataFrame, pairs: DataFrame, cols: list[str], fn, schema: str) -> DataFrame:
    """Apply ``fn`` to every group: the points of an A block, and those of a chunk of its B blocks."""
    chunks = pairs.select(*GROUP).distinct()
    others = pairs.where((F.col("a_cell") != F.col("b_cell")) | (F.col("a_block") != F.col("b_block")))
    a = points.select(F.col("cell").alias("a_cell"), F.col("block").alias("a_block"), *cols).join(chunks, ["a_cell", "a_block"])
    b = points.select(F.col("cell").alias("b_cell"), F.col("block").alias("b_block"), *cols).join(others, ["b_cell", "b_block"])
    rows = (a.select(*GROUP, F.lit(True).alias("is_a"), *cols)
            .unionByName(b.select(*GROUP, F.lit(False).alias("is_a"), *cols)))
    # Groups cost time, not bytes, so they are dealt to many tasks by hand.
    tasks = max(1, min(chunks.count(), MOST_TASKS))
    return rows.repartition(tasks, *GROUP).groupBy(*GROUP).applyInArrow(fn, schema)


def _vectors(table: pa.Table) -> np.ndarray:
    col = table.column("v").combine_chunks()
    if len(col) == 0:
        return np.zeros((0, 0))
    flat = col.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(col), -1).astype(np.float64, copy=False)


def _sides(table: pa.Table) -> Iterator[tuple[pa.Table, pa.Table, bool]]:
    """What a group compares: its A block with its B blocks and, in chunk 0, with itself (then true)."""
    mask = table.column("is_a").to_numpy(zero_copy_only=False).astype(bool)
    a, b = table.filter(pa.array(mask)), table.filter(pa.array(~mask))
    if a.num_rows and b.num_rows:
        yield a, b, False
    if a.num_rows and table.column("chunk")[0].as_py() == 0:
        yield a, a, True


def _ids(table: pa.Table, name: str = "id") -> np.ndarray:
    return table.column(name).to_numpy(zero_copy_only=False).astype(np.int64)


def _within(va: np.ndarray, vb: np.ndarray, eps2: float) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield (row slice of A, boolean matrix of B within eps) chunk by chunk.

    A matrix product gives an upper bound of all squared distances at once; pairs
    for which that is too close to eps are then judged by their differences.
    """
    d = max(1, va.shape[1])
    step, pairs = max(1, CHUNK_ELEMENTS // max(1, len(vb))), max(1, CHUNK_ELEMENTS // d)
    # |a|^2 + |b|^2 - 2ab, where each of the three sums is off by d roundings of the squares at most.
    slack = 4 * (d + 2) * np.finfo(float).eps
    right = np.vstack([vb.T, np.ones(len(vb)), np.einsum("ij,ij->i", vb, vb) * (1 + slack)])
    for start in range(0, len(va), step):
        chunk = va[start:start + step]
        size = np.einsum("ij,ij->i", chunk, chunk)
        distance = np.column_stack([-2.0 * chunk, size * (1 + slack), np.ones(len(chunk))]) @ right
        near = distance <= eps2
        # Only a b with |b| <= |a| + 2 eps can be near, which limits the squares and so the rounding.
        largest = size + np.square(np.sqrt(size) + 2 * np.sqrt(eps2))
        far = distance > (eps2 + 2 * slack * largest)[:, None]
        if np.count_nonzero(near) + np.count_nonzero(far) < near.size:
            i, j = np.nonzero(~(near | far))
            for at in range(0, len(i), pairs):
                rows, columns = i[at:at + pairs], j[at:at + pairs]
                diff = chunk[rows] - vb[columns]
                near[rows, columns] = np.einsum("ij,ij->i", diff, diff) <= eps2
        yield slice(start, start + step), near


def _near_matrix(va: np.ndarray, vb: np.ndarray, eps2: float) -> np.ndarray:
    near = np.zeros((len(va), len(vb)), dtype=bool)
    for rows, chunk in _within(va, vb, eps2):
        near[rows] = chunk
    return near


def _count_pass(eps2: float):
    def run(table: pa.Table) -> pa.Table:
        ids, counts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for a, b, same in _sides(table):
            of_a, of_b = np.zeros(a.num_rows, np.int64), np.zeros(b.num_rows, np.int64)
            for rows, near in _within(_vectors(a), _vectors(b), eps2):
                of_a[rows] = np.count_nonzero(near, axis=1)
                if not same:
                    of_b += np.count_nonzero(near, axis=0)
            ids += [_ids(a)] if same else [_ids(a), _ids(b)]
            counts += [of_a] if same else [of_a, of_b]
        return pa.table({"id": np.concatenate(ids), "n": np.concatenate(counts)})
    return run


def _joined(lab: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``lab``, the smallest node of each node's component, after joining nodes ``a`` to nodes ``b``."""
    while True:
        low = np.minimum(lab[a], lab[b])
        new = lab.copy()
        np.minimum.at(new, lab[a], low)
        np.minimum.at(new, lab[b], low)
        new = new[new]
        if np.array_equal(new, lab):
            return lab
        lab = new


def _edge_pass(eps2: float):
    """Edges from each point to the smallest id of its component in the group.

    Points that are known to be connected are not compared any more.
    """
    def run(table: pa.Table) -> pa.Table:
        nodes = np.unique(_ids(table))
        lab = np.arange(len(nodes))
        # A block with itself comes first: its points are then connected, as far as they can be.
        for a, b, _ in sorted(_sides(table), key=lambda side: not side[2]):
            va, vb = _vectors(a), _vectors(b)
            ia, ib = np.searchsorted(nodes, _ids(a)), np.searchsorted(nodes, _ids(b))
            step = max(1, CHUNK_ELEMENTS // len(vb))
            for at in range(0, len(va), step):
                rows = ia[at:at + step]
                other = np.flatnonzero(lab[ib] != lab[rows[0]]) if (lab[rows] == lab[rows[0]]).all() else np.arange(len(ib))
                if not len(other):
                    continue
                columns = ib[other]
                near = _near_matrix(va[at:at + step], vb[other], eps2)
                while True:
                    # Every point joins one other component, so few are left after each turn.
                    near &= lab[rows][:, None] != lab[columns]
                    i, j = np.flatnonzero(near.any(axis=1)), np.flatnonzero(near.any(axis=0))
                    if not len(i):
                        break
                    lab = _joined(lab, np.concatenate([rows[i], rows[near[:, j].argmax(axis=0)]]),
                                  np.concatenate([columns[near[i].argmax(axis=1)], columns[j]]))
        moved = np.flatnonzero(lab != np.arange(len(nodes)))
        return pa.table({"u": pa.array(nodes[moved], pa.int64()), "v": pa.array(nodes[lab[moved]], pa.int64())})
    return run


def _border_pass(eps2: float):
    def run(table: pa.Table) -> pa.Table:
        big = np.iinfo(np.int64).max
        ids, found = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for a, b, same in _sides(table):
            for points, cores in ((a, b),) if same else ((a, b), (b, a)):
                points = points.filter(pc.is_null(points.column("cluster")))
                cores = cores.filter(pc.is_valid(cores.column("cluster")))
                if not (points.num_rows and cores.num_rows):
                    continue
                clusters, best = _ids(cores, "cluster"), np.full(points.num_rows, big)
                for rows, near in _within(_vectors(points), _vectors(cores), eps2):
                    best[rows] = np.where(near, clusters[None, :], big).min(axis=1, initial=big)
                ids.append(_ids(points)[best != big])
                found.append(best[best != big])
        return pa.table({"id": np.concatenate(ids), "cluster": np.concatenate(found)})
    return run


def neighbor_counts(points: DataFrame, eps: float, store: RoundStore, dims: int,
                    grid_dims: int = 3, block_size: int = 512,
                    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS):
    """Blocked points, block pairs and ``(id, neighbors)``; stored, resumable."""
    if eps <= 0:
        raise ValueError("eps must be positive")
    eps2 = float(eps) * float(eps)
    if store.last_complete("counts", up_to=0) is None:
        grid, width = _grid(points, eps, min(grid_dims, dims), dims, block_size)
        size = max(block_size, min(points.count() // BLOCKS, BLOCK_BYTES // (8 * max(1, dims))))
        blocked, blocks = _blocked(points, width, grid, size, max_broadcast_rows)
        attempt = store.new_attempt(0)
        blocked = store.write(attempt, "points", blocked)
        pairs = store.write(attempt, "pairs", _block_pairs(blocks, grid, size))
        partial = _grouped(blocked, pairs, ["id", "v"], _count_pass(eps2), "id long, n long")
        store.write(attempt, "counts", partial.groupBy("id").agg(F.sum("n").alias("neighbors")))
    return store.read(0, "points"), store.read(0, "pairs"), store.read(0, "counts")


def dbscan(points: DataFrame, eps: float, min_samples: int, store: RoundStore,
           dims: int, grid_dims: int = 3, block_size: int = 512,
           max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DbscanResult:
    """Cluster ``(id, v)`` points (``v`` an array of doubles of length ``dims``)."""
    spark: SparkSession = points.sparkSession
    eps2 = float(eps) * float(eps)
    blocked, pairs, counts = neighbor_counts(points, eps, store, dims, grid_dims, block_size,
                                             max_broadcast_rows)
    flagged = blocked.join(counts, "id").withColumn("is_core", F.col("neighbors") >= min_samples)
    root = store.base.split("/tidewater-rounds/")[0]
    key = f"{store.base.rsplit('/', 1)[-1]}-min{min_samples}"
    clusters = RoundStore(spark, "dbscan-clusters", key, root=root)

    cores = flagged.where("is_core")
    if clusters.last_complete("cores", up_to=0) is None:
        edges = _grouped(cores, pairs, ["id", "v"], _edge_pass(eps2), "u long, v long")
        comps = connected_components(edges, cores.select(F.col("id").alias("node")),
                                     RoundStore(spark, "dbscan-components", key, root=root))
        clusters.write(clusters.new_attempt(0), "cores",
                       comps.select(F.col("node").alias("id"), F.col("component").alias("cluster")))
    core_labels = clusters.read(0, "cores")

    # A point without other neighbours has no core among them; only groups with candidates compare anything.
    candidates = flagged.where(~F.col("is_core") & (F.col("neighbors") > 1)).select(
        "cell", "block", "id", "v", F.lit(None).cast("long").alias("cluster"))
    places = candidates.select("cell", "block").distinct()
    asking = pairs.join(places.toDF("a_cell", "a_block"), ["a_cell", "a_block"], "left_semi").select(*pairs.columns).union(
        pairs.join(places.toDF("b_cell", "b_block"), ["b_cell", "b_block"], "left_semi").select(*pairs.columns)).distinct()
    labelled_cores = cores.join(core_labels, "id").select("cell", "block", "id", "v", "cluster")
    borders = _grouped(candidates.unionByName(labelled_cores), asking, ["id", "v", "cluster"],
                       _border_pass(eps2), "id long, cluster long") \
        .groupBy("id").agg(F.min("cluster").alias("cluster"))

    labels = (flagged.select("id", "is_core")
              .join(core_labels.unionByName(borders), "id", "left")
              .select("id", F.coalesce("cluster", F.lit(NOISE).cast("long")).alias("cluster"),
                      "is_core"))
    return DbscanResult(labels=labels, neighbor_counts=counts.select("id", "neighbors"))


def dbscan_store(spark: SparkSession, job: str, params: dict, *inputs: DataFrame) -> RoundStore:
    return RoundStore(spark, job, run_key(spark, ALGORITHM_VERSION, params, *inputs))
