"""Gradient-boosted trees from distributed histograms, kept as a table that scores any data.

Feature values are binned once (at most 254 thresholds a feature, bin 0 for
missing values), so a row is a few bytes and a node's rows are summed up by a
histogram of bounded size.  Rows are kept by the thousands in one record.  A tree grows in two phases:

* Nodes with many rows are split level by level.  Every task adds up its rows by
  node, feature and bin, Spark adds up the tasks' histograms, and the driver
  reads the best splits off them.
* A node with few rows is cheaper to finish in one piece.  All such nodes of a
  round are sent to tasks, one group a node, which grow the rest of the tree.

Both phases find the same splits.  Gradients are rounded to multiples of a
power of two, small enough to be exact in any order of addition, and rows are
drawn by a hash of their key; a model therefore does not depend on how the data
is partitioned or on how many cores there are.

A split's gain is ``Q(left) + Q(right) - Q(node)`` with ``Q = G**2 / (H + penalty)``,
where G and H are a node's sums of gradients (towards the label) and curvatures.
A leaf adds ``rate * G / (H + penalty)`` to the margin.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.rounds import RoundStore, materialized

MAX_BINS = 255
# Thresholds come from about this many rows, drawn by a hash of their key.
EDGE_ROWS = 100_000
# Nodes whose histograms are searched at once.
NODES_AT_ONCE = 32
# Rows that are added to a histogram at once: each addition costs time for every cell.
ROWS_AT_ONCE = 1 << 18
# With more rows in small nodes than this, the last two levels are split by histograms, too.
MOST_HANDED_OVER = 2_000_000
# Rows of one task, about.
TASK_ROWS = 1_000_000
# Tasks that finish the small nodes of a round, at most; each takes one group after another.
MOST_TASKS = 1000
# Margins are written back to the rows after so many rounds; until then they follow from the trees.
CARRY_ROUNDS = 10
# A resumable run keeps its trees after so many rounds, and at the end.
STORE_ROUNDS = 5

NODE = np.dtype([("feature", "i2"), ("bin", "u1"), ("null_left", "?"), ("value", "f8"), ("rows", "f8"),
                 ("residual", "f8"), ("curvature", "f8"), ("gain", "f8")])
NODE_DDL = ("slot int, node long, feature int, bin int, null_left boolean, value double, rows double, "
            "residual double, curvature double, gain double")

# Thousands of rows are kept as one record, a blob for each of these, so that Spark handles few records
# however often the rows are read.  Bins and margins stand feature by feature and slot by slot.
BLOCK = {"bins": np.uint8, "label": np.float64, "key": np.int64, "fold": np.int32, "weight": np.float64,
         "margin": np.float64}
BLOCK_DDL = ", ".join(f"{name} binary" for name in BLOCK) + ", size long, total double, most double"


@dataclass(frozen=True)
class Settings:
    """``objective`` is 'squared', 'logistic' (label 0 or 1) or 'softmax' (label 0 to classes - 1)."""

    objective: str = "squared"
    classes: int = 1
    rounds: int = 10
    depth: int = 6
    rate: float = 0.3
    penalty: float = 1.0
    least_gain: float = 0.0
    subsample: float = 1.0
    base: float = 0.0
    seed: int = 0
    # Models grown side by side; model m leaves out the rows of fold m.
    folds: int = 1
    # Nodes of at most so many rows are finished by one task.
    local_rows: int = 200_000

    @property
    def slots(self) -> int:
        """Trees of one round: one for each model and class."""
        return self.folds * self.classes


# ---------------------------------------------------------------- bins

def bin_edges(df: DataFrame, size: int, features: Sequence[str], key: Column,
              bins: int = MAX_BINS) -> list[np.ndarray]:
    """Ascending thresholds of each feature of ``size`` rows: all its values if they are few, else quantiles."""
    share = min(1.0, EDGE_ROWS / max(size, 1))
    drawn = df.where(F.pmod(F.xxhash64(key), F.lit(1 << 20)) < share * (1 << 20)).select(
        *[F.col(c).cast("double").alias(f"f{i}") for i, c in enumerate(features)]).toArrow()
    edges = []
    for column in drawn.columns:
        values = column.to_numpy()
        values, times = np.unique(values[~np.isnan(values)], return_counts=True)
        if len(values) > bins - 1:
            ranks = np.cumsum(times)
            at = np.searchsorted(ranks, np.arange(1, bins - 1) / (bins - 1) * ranks[-1])
            values = values[np.append(np.unique(at), -1)]
        edges.append(values[:-1])
    return edges


def to_bins(columns: Sequence[np.ndarray], edges: Sequence[np.ndarray]) -> np.ndarray:
    """One row a feature: 0 for a missing value, else 1 + the number of thresholds below it."""
    out = np.zeros((len(edges), len(columns[0]) if columns else 0), np.uint8)
    for row, values, limits in zip(out, columns, edges):
        row[:] = np.where(np.isnan(values), 0, 1 + np.searchsorted(limits, values))
    return out


# ---------------------------------------------------------------- trees

def step(tree: np.ndarray, node: np.ndarray, flat_bins: np.ndarray, levels: int = 1) -> np.ndarray:
    """Move rows from ``node`` down by ``levels``; they stay where a node has no children.

    Node k has the children 2k and 2k + 1.  ``flat_bins`` holds the bins of all rows, feature by feature.
    """
    inner, number, each = tree["feature"] >= 0, np.arange(len(tree)), np.arange(len(node))
    start = np.where(inner, tree["feature"], 0) * np.int64(len(node))
    child = np.where(inner, 2 * number, number)
    # Bins from ``low`` to ``low + span`` go left.  Smaller ones wrap around to large numbers.
    low = (inner & ~tree["null_left"]).astype(np.uint8)
    span = np.where(inner, tree["bin"], 255).astype(np.uint8) - low
    for _ in range(levels):
        value = flat_bins[start[node] + each]
        node = child[node] + (value - low[node] > span[node])
    return node


def descend(tree: np.ndarray, bins: np.ndarray) -> np.ndarray:
    """The node that each row reaches."""
    levels = int(np.flatnonzero(tree["feature"] >= 0).max(initial=0)).bit_length()
    return step(tree, np.ones(bins.shape[1], np.int64), bins.reshape(-1), levels)


def places(nodes: np.ndarray, depth: int) -> np.ndarray:
    """For each node of a tree its place in ``nodes``, or -1."""
    place = np.full(2 << depth, -1)
    place[nodes] = np.arange(len(nodes))
    return place


def histogram(place: np.ndarray, places: int, bins: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Sums of each of ``sums`` by place, feature and bin."""
    width = MAX_BINS + 1
    # The curvature of a squared error is 1, so its sums are the numbers of rows.
    counted = np.array_equal(sums[0], sums[2])
    out = np.empty((places, len(bins), width, len(sums)))
    for f, values in enumerate(bins):
        cell = place * width + values
        for i, weights in enumerate(sums[:2] if counted else sums):
            out[:, f, :, i] = np.bincount(cell, weights, places * width).reshape(places, width)
    if counted:
        out[..., 2] = out[..., 0]
    return out


def split(tree: np.ndarray, at: np.ndarray, cells: np.ndarray, limits: np.ndarray, s: Settings) -> np.ndarray:
    """Split the nodes ``at`` by their histograms where that gains enough; returns their children.

    ``limits`` counts each feature's thresholds.  Of equal gains the first feature
    and threshold win, and missing values go right.
    """
    def quality(sums):
        return np.square(sums[..., 1]) / (sums[..., 2] + s.penalty)

    total = cells[:, 0].sum(axis=1)
    known = cells[:, :, 1:-1].cumsum(axis=2)
    left = np.stack([known, known + cells[:, :, :1]], axis=3)
    right = total[:, None, None, None] - left
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = quality(left) + quality(right) - quality(total)[:, None, None, None]
    gain[(left[..., 0] <= 0) | (right[..., 0] <= 0) | np.isnan(gain)] = -np.inf
    gain[:, np.arange(known.shape[2]) >= limits[:, None]] = -np.inf
    flat = gain.reshape(len(at), -1)
    best = flat.argmax(axis=1)
    found = flat[np.arange(len(at)), best]
    good = np.flatnonzero((found >= s.least_gain) & (found > 0))
    feature, threshold, null_left = np.unravel_index(best[good], gain.shape[1:])
    parent = at[good]
    tree["feature"][parent], tree["bin"][parent], tree["null_left"][parent] = feature, threshold + 1, null_left
    tree["gain"][parent] = found[good]
    for child, side in ((2 * parent, left), (2 * parent + 1, right)):
        add_sums(tree, child, side[good, feature, threshold, null_left], s)
    return np.sort(np.concatenate([2 * parent, 2 * parent + 1]))


def add_sums(tree: np.ndarray, at: np.ndarray, sums: np.ndarray, s: Settings) -> None:
    """Record rows, gradients and curvatures of nodes, and what each adds as a leaf."""
    tree["rows"][at], tree["residual"][at], tree["curvature"][at] = sums.T
    tree["value"][at] = s.rate * sums[:, 1] / np.maximum(sums[:, 2] + s.penalty, 1e-12)


def splittable(nodes: np.ndarray, depth: int) -> np.ndarray:
    return nodes[nodes < 1 << depth]


def finish(start: int, bins: np.ndarray, sums: np.ndarray, limits: np.ndarray, s: Settings) -> np.ndarray:
    """Grow everything below a node from its rows; returns a tree with only those nodes filled."""
    tree = empty_trees(1, s.depth)[0]
    add_sums(tree, np.array([start]), sums.sum(axis=1)[None], s)
    node, level = np.full(bins.shape[1], start), splittable(np.array([start]), s.depth)
    while len(level):
        children = []
        for i in range(0, len(level), NODES_AT_ONCE):
            part = level[i:i + NODES_AT_ONCE]
            place = places(part, s.depth)[node]
            here = np.flatnonzero(place >= 0)
            cells = histogram(place[here], len(part), bins.take(here, axis=1), sums.take(here, axis=1))
            children.append(split(tree, part, cells, limits, s))
        node = step(tree, node, bins.reshape(-1))
        level = splittable(np.concatenate(children), s.depth)
    return tree


def empty_trees(slots: int, depth: int) -> np.ndarray:
    trees = np.zeros((slots, 2 << depth), NODE)
    trees["feature"] = -1
    return trees


# ---------------------------------------------------------------- margins and gradients

def add_margins(margins: np.ndarray, rounds: Sequence[np.ndarray], bins: np.ndarray) -> np.ndarray:
    """``margins`` (a row a slot) plus what the trees of ``rounds`` add."""
    margins = margins.copy()
    for trees in rounds:
        for slot, tree in enumerate(trees):
            margins[slot] += tree["value"][descend(tree, bins)]
    return margins


def outputs(margins: np.ndarray, s: Settings) -> np.ndarray:
    """Predictions ('squared') or probabilities, a row a slot."""
    if s.objective == "squared":
        return margins
    if s.objective == "logistic":
        return 1 / (1 + np.exp(-margins))
    by_model = margins.reshape(s.folds, s.classes, -1)
    shares = np.exp(by_model - by_model.max(axis=1, keepdims=True))
    return (shares / shares.sum(axis=1, keepdims=True)).reshape(margins.shape)


def gradients(label: np.ndarray, margins: np.ndarray, s: Settings) -> tuple[np.ndarray, np.ndarray]:
    """Gradient towards the label and curvature of each row, a row a slot."""
    got = outputs(margins, s)
    if s.objective == "squared":
        return label - got, np.ones_like(got)
    wanted = label == np.tile(np.arange(s.classes), s.folds)[:, None] if s.objective == "softmax" else label
    return wanted - got, got * (1 - got)


def uniform(key: np.ndarray, salt: int) -> np.ndarray:
    """A value in [0, 1) fixed by a row's key and ``salt``."""
    x = key.view(np.uint64) + np.uint64((salt + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return (x ^ (x >> np.uint64(31))) / 2.0 ** 64


@dataclass
class Grower:
    """What a task needs to know to sum up or hand over its rows."""

    s: Settings
    n_features: int
    limits: np.ndarray
    step: float                 # gradients are multiples of this
    carried: list[np.ndarray]   # trees not yet in the rows' margins
    trees: np.ndarray           # the trees of this round so far

    def rows(self, block: dict[str, np.ndarray], take: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Bins and margins (a row a slot) of a block, or of some of its rows."""
        size = len(block["label"])
        bins, margins = block["bins"].reshape(self.n_features, size), block["margin"].reshape(self.s.slots, size)
        if take is not None and len(take) < size:
            bins, margins = bins.take(take, axis=1), margins.take(take, axis=1)
        return bins, add_margins(margins, self.carried, bins)

    def parts(self, batches: Iterator[pa.RecordBatch], open_nodes: dict[int, np.ndarray], number: int):
        """For each block and slot: the rows in open nodes, as (slot, place among the nodes, bins, sums)."""
        s = self.s
        place_of = {slot: places(nodes, s.depth) for slot, nodes in open_nodes.items()}
        for block in itertools.chain.from_iterable(map(_blocks, batches)):
            drawn = np.flatnonzero(uniform(block["key"], s.seed * 1_000_003 + number) < s.subsample)
            if not len(drawn):
                continue
            bins, margins = self.rows(block, drawn)
            label, weight, fold = (block[c][drawn] for c in ("label", "weight", "fold"))
            g, h = gradients(label, margins, s)
            for slot in open_nodes:
                place = place_of[slot][descend(self.trees[slot], bins)]
                take = np.flatnonzero((fold != slot // s.classes) & (place >= 0))
                sums = np.stack([np.ones(len(take)), np.round(g[slot, take] / self.step) * self.step,
                                 np.round(h[slot, take] / self.step) * self.step]) * weight[take]
                yield slot, place[take], bins.take(take, axis=1), sums


def _blocks(batch: pa.RecordBatch) -> Iterator[dict[str, np.ndarray]]:
    for i in range(len(batch)):
        yield {name: np.frombuffer(batch.column(name)[i].as_buffer(), kind) for name, kind in BLOCK.items()}


def _gathered(parts: Iterator[tuple]) -> Iterator[tuple]:
    """The same rows in fewer and larger parts."""
    held: dict[int, list] = {}
    size = 0
    for slot, *part in parts:
        held.setdefault(slot, []).append(part)
        size += len(part[0])
        if size >= ROWS_AT_ONCE:
            yield from _joined(held)
            held, size = {}, 0
    yield from _joined(held)


def _joined(held: dict[int, list]) -> Iterator[tuple]:
    for slot, parts in held.items():
        yield slot, *(np.concatenate(arrays, axis=-1) for arrays in zip(*parts))


def _packed(matrix: np.ndarray) -> pa.Array:
    """One binary value for each column of ``matrix``."""
    data = np.ascontiguousarray(matrix.T)
    width = data.dtype.itemsize * data.shape[1]
    return pa.Array.from_buffers(pa.binary(), len(data), [
        None, pa.py_buffer((np.arange(len(data) + 1) * width).astype(np.int32)), pa.py_buffer(data)])


def _split_large(rows: DataFrame, grower: Grower, large: dict[int, np.ndarray], number: int) -> dict[int, np.ndarray]:
    """Split nodes by histograms that Spark adds up over all tasks; returns their children by slot."""
    width = MAX_BINS + 1

    def run(batches):
        total: dict[int, np.ndarray] = {}
        for slot, place, bins, sums in _gathered(grower.parts(batches, large, number)):
            cells = histogram(place, len(large[slot]), bins, sums)
            if slot in total:
                total[slot] += cells
            else:
                total[slot] = cells
        for slot, cells in total.items():
            flat = cells.reshape(-1, 3)
            held = np.flatnonzero(flat[:, 0])
            yield pa.RecordBatch.from_pydict({
                "slot": np.full(len(held), slot, np.int32), "cell": held, "n": flat[held, 0], "g": flat[held, 1],
                "h": flat[held, 2]})

    summed = rows.mapInArrow(run, "slot int, cell long, n double, g double, h double").groupBy("slot", "cell").agg(
        F.sum("n").alias("n"), F.sum("g").alias("g"), F.sum("h").alias("h")).toArrow()
    slots, cell = summed.column("slot").to_numpy(), summed.column("cell").to_numpy()
    values = np.stack([summed.column(c).to_numpy() for c in "ngh"], axis=1)
    children = {}
    for slot, nodes in large.items():
        here = slots == slot
        cells = np.zeros((len(nodes) * grower.n_features * width, 3))
        cells[cell[here]] = values[here]
        cells = cells.reshape(len(nodes), grower.n_features, width, 3)
        if nodes[0] == 1:
            add_sums(grower.trees[slot], nodes, cells[:, 0].sum(axis=1), grower.s)
        children[slot] = np.concatenate([
            split(grower.trees[slot], nodes[i:i + NODES_AT_ONCE], cells[i:i + NODES_AT_ONCE], grower.limits, grower.s)
            for i in range(0, len(nodes), NODES_AT_ONCE)])
    return children


def _finish_small(rows: DataFrame, grower: Grower, small: dict[int, np.ndarray], number: int) -> None:
    """Send the rows of small nodes to one group a node, and take the finished subtrees."""
    s, limits = grower.s, grower.limits

    def hand_over(batches):
        for slot, place, bins, sums in _gathered(grower.parts(batches, small, number)):
            order = np.argsort(place, kind="stable")
            ends = np.cumsum(np.bincount(place, minlength=len(small[slot])))
            at = [rows for rows in np.split(order, ends[:-1]) if len(rows)]
            yield pa.RecordBatch.from_pydict({
                "slot": np.full(len(at), slot, np.int32), "node": small[slot][[place[rows[0]] for rows in at]],
                "bins": [bins.take(rows, axis=1).tobytes() for rows in at],
                "sums": [sums.take(rows, axis=1).tobytes() for rows in at]})

    def grow(table: pa.Table) -> pa.Table:
        bins, sums = (np.concatenate([np.frombuffer(part.as_buffer(), kind).reshape(height, -1)
                                      for part in table.column(c)], axis=1)
                      for c, kind, height in (("bins", np.uint8, grower.n_features), ("sums", np.float64, 3)))
        tree = finish(table.column("node")[0].as_py(), bins, sums, limits, s)
        at = np.flatnonzero(tree["rows"])
        return pa.table({"slot": np.full(len(at), table.column("slot")[0].as_py(), np.int32), "node": at} | {
            c: tree[c][at].astype(np.int32) if c in ("feature", "bin") else tree[c][at] for c in NODE.names})

    # The groups are few and cost time, not bytes, so they are dealt to many tasks by hand.
    tasks = min(sum(map(len, small.values())), MOST_TASKS)
    grown = rows.mapInArrow(hand_over, "slot int, node long, bins binary, sums binary").repartition(
        tasks, "slot", "node").groupBy("slot", "node").applyInArrow(grow, NODE_DDL).toArrow()
    slot, node = grown.column("slot").to_numpy(), grown.column("node").to_numpy()
    for c in NODE.names:
        grower.trees[c][slot, node] = grown.column(c).to_numpy(zero_copy_only=False)


# ---------------------------------------------------------------- model

@dataclass
class BoostedTrees:
    """A fitted model: thresholds and trees (round by slot by node)."""

    settings: Settings
    features: list[str]
    edges: list[np.ndarray]
    trees: np.ndarray

    def score(self, df: DataFrame, name: str = "scores", fold: Column | None = None) -> DataFrame:
        """``df`` with an array column: the prediction, the probability of label 1, or one for each class.

        With several models, ``fold`` names the one to ask.  Null and NaN features
        count as missing; rows with equal features get equal scores.
        """
        return self._scored(df, name, fold, every_round=False)

    def score_rounds(self, df: DataFrame, name: str = "scores") -> DataFrame:
        """As ``score``, but with one array for each number of rounds, from 1."""
        return self._scored(df, name, None, every_round=True)

    def _scored(self, df: DataFrame, name: str, fold: Column | None, every_round: bool) -> DataFrame:
        s, edges, trees = self.settings, self.edges, self.trees

        @F.pandas_udf("array<array<double>>" if every_round else "array<double>")
        def scores(model: pd.Series, *columns: pd.Series) -> pd.Series:
            bins = to_bins([c.to_numpy(np.float64, na_value=np.nan) for c in columns], edges)
            margins, asked, each = np.full((s.slots, len(model)), s.base), model.to_numpy(), np.arange(len(model))
            rounds = []
            for n in range(len(trees) + 1):
                margins = add_margins(margins, trees[n - 1:n] if n else [], bins)
                if every_round or n == len(trees):
                    rounds.append(outputs(margins, s).reshape(s.folds, s.classes, -1)[asked, :, each])
            got = np.stack(rounds[1:], axis=1) if every_round else rounds[-1]
            return pd.Series([x.tolist() for x in got])

        model = (F.lit(0) if fold is None else fold).cast("int")
        return df.withColumn(name, scores(model, *[F.col(c).cast("double") for c in self.features]))

    def nodes(self, spark: SparkSession) -> DataFrame:
        """Every node of every tree; trees count from 1, by round, model and class."""
        tree, node = np.nonzero(self.trees["rows"].reshape(-1, self.trees.shape[-1]))
        found = self.trees.reshape(-1, self.trees.shape[-1])[tree, node]
        inner = found["feature"] >= 0
        threshold = np.array([self.edges[f][b - 1] if f >= 0 else np.nan
                              for f, b in zip(found["feature"], found["bin"])], np.float64)
        names = [self.features[f] if f >= 0 else None for f in found["feature"]]
        return spark.createDataFrame(pa.table({
            "tree": pa.array(tree + 1, pa.int32()), "node": pa.array(node, pa.int32()),
            "feature": pa.array(names, pa.string()), "threshold": pa.array(threshold, mask=~inner),
            "null_left": pa.array(found["null_left"], mask=~inner),
            "rows": pa.array(found["rows"].astype(np.int64)), "residual": found["residual"],
            "gain": pa.array(found["gain"], mask=~inner), "value": pa.array(found["value"], mask=inner)}))

    def write(self, spark: SparkSession, path: str) -> None:
        """Store the model as a one-row Parquet table."""
        row = {"settings": [repr(tuple(vars(self.settings).items()))], "features": [self.features],
               "edges": [[e.tolist() for e in self.edges]], "shape": [list(self.trees.shape)],
               "trees": [self.trees.tobytes()]}
        spark.createDataFrame(pa.table(row)).write.parquet(path)

    @staticmethod
    def read(spark: SparkSession, path: str) -> BoostedTrees:
        import ast

        row = spark.read.parquet(path).first()
        return BoostedTrees(Settings(**dict(ast.literal_eval(row.settings))), list(row.features),
                            [np.array(e, np.float64) for e in row.edges],
                            np.frombuffer(bytes(row.trees), NODE).reshape(row.shape))


def fit(df: DataFrame, features: Sequence[str], label: str, key: Column, settings: Settings,
        fold: Column | None = None, fold_cells: bool = False, store: RoundStore | None = None) -> BoostedTrees:
    """Fit boosted trees to the rows of ``df`` that have a label.

    ``key`` identifies a row for drawing; equal keys are drawn together.  With
    ``fold``, model m learns from the rows of all other folds.  ``fold_cells`` first
    replaces rows that fall into the same bins and label by one counted row,
    which pays with few features; it needs ``subsample`` 1.  With a ``store``, the
    trees are kept there every few rounds, and a run that was stopped goes on
    from the last ones kept.
    """
    s = replace(settings, classes=settings.classes if settings.objective == "softmax" else 1)
    if fold_cells and s.subsample < 1:
        raise ValueError("rows that are counted together cannot be drawn one by one")
    names = [f"f{i}" for i in range(len(features))]
    source = df.where(F.col(label).isNotNull()).select(
        *[F.col(c).cast("double").alias(n) for c, n in zip(features, names)], F.col(label).cast("double").alias("label"),
        F.xxhash64(key).alias("key"), (F.lit(-1) if fold is None else fold).cast("int").alias("fold"))
    size = source.count()
    edges = bin_edges(source, size, names, F.col("key"))

    def binned(batches):
        for batch in batches:
            if len(batch):
                bins = to_bins([batch.column(n).to_numpy(zero_copy_only=False) for n in names], edges)
                yield pa.RecordBatch.from_arrays(
                    [_packed(bins), *(batch.column(c) for c in ("label", "key", "fold")), pa.array(np.ones(len(batch)))],
                    ["bins", "label", "key", "fold", "weight"])

    def blocks(batches):
        for batch in batches:
            if len(batch):
                label, key, fold, weight = (batch.column(c).to_numpy() for c in ("label", "key", "fold", "weight"))
                bins = np.frombuffer(b"".join(batch.column("bins").to_pylist()), np.uint8).reshape(len(batch), -1).T
                values = [bins, label, key, fold, weight, np.full((s.slots, len(batch)), s.base)]
                yield pa.RecordBatch.from_pydict(
                    {name: [np.ascontiguousarray(v, BLOCK[name]).tobytes()] for name, v in zip(BLOCK, values)}
                    | {"size": [len(batch)], "total": [weight.sum()], "most": [np.abs(label - s.base).max()]})

    if fold_cells:
        rows = source.mapInArrow(binned, "bins binary, label double, key long, fold int, weight double").groupBy(
            "bins", "label", "fold").agg(F.sum("weight").alias("weight"), F.min("key").alias("key")).mapInArrow(
            blocks, BLOCK_DDL)
    else:
        # Every round reads all rows several times, so each core gets an equal share of them.
        rows = source.mapInArrow(lambda batches: blocks(binned(batches)), BLOCK_DDL).repartition(
            max(df.sparkSession.sparkContext.defaultParallelism, size // TASK_ROWS))
    rows = materialized(rows, "binned-rows")
    size, total, most = rows.agg(F.sum("size"), F.sum("total"), F.max("most")).first()
    bound = (most if s.objective == "squared" else 1.0) or 1.0
    step = 2.0 ** (math.ceil(math.log2(max(total or 1, 1) * bound)) - 50)
    limits = np.array([len(e) for e in edges])
    done = 0 if store is None else (store.last_complete("trees", up_to=s.rounds) or 0)
    made = list(np.frombuffer(bytes(store.read(done, "trees").first()[0]), NODE).reshape(done, s.slots, -1)) if done else []
    carried = list(made)
    held = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for number in range(done, s.rounds if size else 0):
            grower = Grower(s, len(edges), limits, step, carried, empty_trees(s.slots, s.depth))
            waiting: dict[int, list] = {}
            level = {slot: np.array([1]) for slot in range(s.slots)}
            known = False
            while level:
                large = {}
                for slot, nodes in level.items():
                    held_rows = grower.trees[slot]["rows"][nodes] if known else np.full(len(nodes), size)
                    few = held_rows <= s.local_rows
                    if nodes[0] >= 1 << max(s.depth - 2, 0) and held_rows[few].sum() > MOST_HANDED_OVER:
                        few[:] = False
                    waiting.setdefault(slot, []).extend(nodes[few])
                    if not few.all():
                        large[slot] = nodes[~few]
                children = _split_large(held, grower, large, number) if large else {}
                known = True
                level = {slot: nodes for slot, all_nodes in children.items()
                         if len(nodes := splittable(all_nodes, s.depth))}
            small = {slot: np.array(nodes) for slot, nodes in waiting.items() if nodes}
            if small:
                _finish_small(held, grower, small, number)
            made.append(grower.trees)
            if store is not None and ((number + 1) % STORE_ROUNDS == 0 or number + 1 == s.rounds):
                store.write(store.new_attempt(number + 1), "trees", df.sparkSession.createDataFrame(
                    [(bytearray(np.stack(made).tobytes()),)], "trees binary"))
            carried = carried + [grower.trees]
            if len(carried) >= CARRY_ROUNDS and number + 1 < s.rounds:
                carry = materialized(held.mapInArrow(_carry(grower, carried), held.schema), "margins")
                held.unpersist()
                held, carried = carry.persist(StorageLevel.MEMORY_AND_DISK), []
    finally:
        held.unpersist()
    trees = np.stack(made) if made else np.zeros((0, s.slots, 2 << s.depth), NODE)
    return BoostedTrees(s, list(features), edges, trees)


def _carry(grower: Grower, carried: list[np.ndarray]):
    """Write the margins after the trees of ``carried`` into the rows."""
    after = replace(grower, carried=carried)

    def run(batches):
        for batch in batches:
            if len(batch):
                margins = [after.rows(block)[1].tobytes() for block in _blocks(batch)]
                yield batch.set_column(batch.schema.get_field_index("margin"), "margin", pa.array(margins, pa.binary()))

    return run
