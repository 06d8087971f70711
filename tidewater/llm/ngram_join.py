"""Groups of near copies: a Jaccard join over word n-grams with a prefix tree.

Two documents link when their sets of distinct n-grams of ``size`` words (A to Z
in lower case) have a Jaccard index of at least ``percent`` / 100, which must not
be below one half.  A group is a connected component of links, so pairs are never
listed.

1. N-grams get one global order, rare ones first.  Two linked sets share
   ``common(n)`` n-grams among the first ``n - ceil(n * percent / 100) +
   common(n)`` of each.  Spark groups these prefixes; a document with fewer
   shared ones has no partner, which settles most documents.
2. The shared n-grams of the others are dealt into fewer buckets than linked
   sets must share, so two of them meet in one bucket: pairs of n-grams from a
   bucket connect documents to clusters.
3. A large cluster is cut into parts, so no task holds an unbounded one.  Each
   part is compared with itself and with the first part.  That links most sets
   of a group of copies; only the sets outside the cluster's largest group are
   then compared with all parts.
4. A task stores the sets of one part in a prefix tree, frequent n-grams first,
   and walks it once for all sets of the other part together.  Sets with a
   common path share their partial overlaps, and a subtree is left as soon as
   no set can reach the threshold with what remains, or all are linked already.
"""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.text import (Block, Words, documents, free_name, likely, map_blocks, mix, runs_of,
                                span_names, stored, words_of)
from tidewater.ml.components import connected_components
from tidewater.rounds import RoundStore

# Words of an n-gram and least Jaccard index in percent, where a caller names none.
SIZE = 4
PERCENT = 85
# So many of the most frequent n-grams are ranked by frequency; all others come
# before them, ordered by name.  Any number gives the same links.
RANKED = 200_000
# N-grams in a part of a cluster: the memory of one task's tree.
PART_GRAMS = 300_000
STEP = 24


def common(n):
    """How many n-grams of their prefixes sets of at least ``n`` n-grams share if they link."""
    return 1 + n * 8 // 100


def smallest_partner(n, percent: int = PERCENT):
    """The size of the smallest set that can link with one of ``n`` n-grams."""
    return -(-n * percent // 100)


def grams_of(words: Words, size: int = SIZE) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams by row: row number and name, sorted by both.

    A text of fewer words than an n-gram is one n-gram; an empty one has none.
    """
    at, names = runs_of(words, size)
    short = np.flatnonzero((words.counts > 0) & (words.counts < size))
    row = np.concatenate([words.row[at], short])
    names = np.concatenate([names, span_names(words.names, words.first[short], words.first[short + 1])])
    order = np.lexsort((names, row))
    row, names = row[order], names[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (names[1:] != names[:-1])
    return row[new], names[new]


def set_names(row: np.ndarray, grams: np.ndarray, n_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Bounds of each row's n-grams and a name of the whole set."""
    bounds = np.searchsorted(row, np.arange(n_rows + 1))
    return bounds, span_names(grams, bounds[:-1], bounds[1:]).view(np.int64)


def frequent_grams(docs: DataFrame, size: int = SIZE) -> np.ndarray:
    """The n-grams that most often recur within a block of documents, rarest first."""
    def run(block: Block) -> dict:
        names, times = np.unique(grams_of(words_of(block, lower=True), size)[1], return_counts=True)
        return {"gram": names[times > 1].view(np.int64), "times": times[times > 1]}

    counts = map_blocks(docs, ["text"], "gram long, times long", run).groupBy("gram").agg(F.sum("times").alias("times"))
    top = counts.orderBy(F.desc("times"), "gram").limit(RANKED).select("gram").toArrow()
    return top.column("gram").to_numpy()[::-1].view(np.uint64)


def with_text_names(docs: DataFrame, key: str) -> DataFrame:
    return docs.select(key, "text", F.xxhash64("text").alias("text_name"))


def _prefixes(docs: DataFrame, key: str, size: int, percent: int) -> DataFrame:
    """Each document's set: size, name, and the prefix that any linked set must share."""
    ranked = frequent_grams(docs, size)
    order = np.argsort(ranked)
    by_name = ranked[order]

    def run(block: Block) -> dict:
        row, grams = grams_of(words_of(block, lower=True), size)
        bounds, names = set_names(row, grams, len(block.rows))
        rank = np.zeros(len(grams), np.int64)
        if len(by_name):
            at = np.minimum(np.searchsorted(by_name, grams), len(by_name) - 1)
            rank = np.where(by_name[at] == grams, order[at] + 1, 0)
        sizes = np.diff(bounds)
        by_rank = np.lexsort((grams, rank, row))
        prefix = np.where(sizes > 0, np.minimum(sizes, sizes - smallest_partner(sizes, percent) + common(sizes)), 0)
        first = np.arange(len(grams)) - np.repeat(bounds[:-1], sizes) < np.repeat(prefix, sizes)
        ends = np.concatenate([[0], np.cumsum(prefix)])
        return {key: block.rows.column(key), "text_name": block.rows.column("text_name"), "n_shingles": sizes,
                "set_name": pa.array(names, mask=sizes == 0),
                "prefix": pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                                   pa.array(grams[by_rank][first].view(np.int64)))}

    return map_blocks(with_text_names(docs, key), [key, "text", "text_name"],
                      f"{key} long, text_name long, n_shingles long, set_name long, prefix array<long>", run)


def bucket_keys(grams: np.ndarray, n: int, percent: int = PERCENT) -> np.ndarray:
    """Keys of a set of size ``n`` with the shared prefix n-grams ``grams``: linked sets have one in common.

    A set uses as many buckets (a power of two) as its size allows, and also
    half as many where a smaller partner would.  Sets that need not share two
    n-grams use the n-grams themselves.
    """
    keys, partner = [], smallest_partner(n, percent)
    for buckets in {int(common(m) - 1).bit_length() for m in (smallest_partner(partner, percent), partner)}:
        if not buckets:
            keys.append(mix(grams))
            continue
        order = np.sort(mix(grams))
        bucket = order >> np.uint64(65 - buckets) if buckets > 1 else np.zeros(len(order), np.uint64)
        for step in range(1, len(order)):
            at = np.flatnonzero(bucket[step:] == bucket[:-step])
            if not len(at):
                break
            keys.append(mix(order[at] * np.uint64(3) + mix(order[at + step])) + np.uint64(buckets))
    return np.unique(np.concatenate(keys)) if keys else np.zeros(0, np.uint64)


def _cluster_edges(grams: DataFrame, percent: int) -> DataFrame:
    """Edges that connect all sets which may link, from rows of (set_name, n, gram)."""
    shared = grams.groupBy("gram").agg(F.min("set_name").alias("v"), F.max("set_name").alias("last")).where("v < last")
    held = (grams.join(stored(shared.select("gram"), "shared-grams"), "gram")
            .groupBy("set_name").agg(F.first("n").alias("n"), F.collect_list("gram").alias("grams")))

    def run(batches):
        for batch in batches:
            names, keys = [], []
            for name, n, grams in zip(*(batch.column(c) for c in ("set_name", "n", "grams"))):
                if len(grams) >= common(smallest_partner(n.as_py(), percent)):
                    keys.append(bucket_keys(grams.values.to_numpy(zero_copy_only=False).view(np.uint64), n.as_py(),
                                            percent))
                    names.append(np.full(len(keys[-1]), name.as_py()))
            if names:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(names)), pa.array(np.concatenate(keys).view(np.int64))], ["set_name", "key"])

    keys = stored(held.mapInArrow(run, "set_name long, key long"), "cluster-keys")
    first = keys.groupBy("key").agg(F.min("set_name").alias("v"), F.max("set_name").alias("last")).where("v < last")
    return keys.join(first, "key").select(F.col("set_name").alias("u"), "v")


def components_of(edges: DataFrame) -> DataFrame:
    """``(set_name, component)`` of the sets that have an edge."""
    edges = stored(edges.where("u != v").distinct(), "edges")
    nodes = edges.select(F.col("u").alias("node")).union(edges.select("v")).distinct()
    store = RoundStore(edges.sparkSession, "near-copies", uuid.uuid4().hex)
    return connected_components(edges, nodes, store).withColumnRenamed("node", "set_name")


def tree_links(tree: list[np.ndarray], others: list[np.ndarray], same: bool, percent: int = PERCENT,
               labels: np.ndarray | None = None) -> np.ndarray:
    """Component labels that join linked sets: one a set, first of ``tree``, then of ``others``.

    Sets are sorted arrays of n-grams.  With ``same``, both lists are the same
    sets and only ``tree`` is labelled.  ``labels`` may join some sets beforehand;
    those are not compared.
    """
    n = len(tree)
    labels = np.arange(n if same else n + len(others)) if labels is None else labels.copy()
    right = labels if same else labels[n:]
    everything = np.concatenate(tree + ([] if same else others))
    names, number, times = np.unique(everything, return_inverse=True, return_counts=True)
    rank = np.empty(len(names), np.int64)
    rank[np.lexsort((names, -times))] = np.arange(len(names))
    number = rank[number]
    ends = np.cumsum([0, *map(len, tree), *([] if same else map(len, others))])
    paths = [np.sort(number[a:b]) for a, b in zip(ends[:n], ends[1:n + 1])]
    held = number[:ends[n]] if same else number[ends[n]:]
    sizes = np.array([len(x) for x in others])
    holder = np.repeat(np.arange(len(others)), sizes)
    by_gram = np.argsort(held, kind="stable")
    bounds = np.searchsorted(held[by_gram], np.arange(len(names) + 1))
    holder = holder[by_gram]

    overlap = np.zeros(len(others), np.int64)
    walked = np.zeros(0, np.int64)
    for y in sorted(range(n), key=lambda i: paths[i].tolist()):
        path = paths[y]
        shared = min(len(path), len(walked))
        differ = np.flatnonzero(path[:shared] != walked[:shared])
        shared = int(differ[0]) if len(differ) else shared
        for g in walked[shared:]:
            overlap[holder[bounds[g]:bounds[g + 1]]] -= 1
        needed = -(-percent * (sizes + len(path)) // (100 + percent))
        needed[len(path) * 100 < percent * sizes] = len(path) + 1
        needed[right == labels[y]] = len(path) + 1
        at = shared
        while at < len(path) and (overlap + (len(path) - at) >= needed).any():
            for g in path[at:at + STEP]:
                overlap[holder[bounds[g]:bounds[g + 1]]] += 1
            at = min(at + STEP, len(path))
        walked = path[:at]
        if at == len(path):
            linked = np.unique(np.append(right[overlap >= needed], labels[y]))
            if len(linked) > 1:
                labels[np.isin(labels, linked)] = linked[0]
    return labels


def _link_parts(table: pa.Table, percent: int, inner: bool) -> pa.Table:
    """Edges between the sets of two parts, and with ``inner`` also within the first one."""
    first = table.column("first").to_numpy(zero_copy_only=False)
    order = np.argsort(~first, kind="stable")
    n = int(first.sum())
    names, known = table.column("set_name").to_numpy()[order], table.column("component").to_numpy()[order]
    grams = table.column("grams").combine_chunks()
    bounds, values = grams.offsets.to_numpy(), grams.values.to_numpy(zero_copy_only=False).view(np.uint64)
    sets = [values[bounds[i]:bounds[i + 1]] for i in order]
    labels = np.unique(known, return_inverse=True)[1]
    if inner and n > 1:
        labels[:n] = tree_links(sets[:n], sets[:n], True, percent, labels[:n])
    if 0 < n < len(sets):
        labels = tree_links(sets[:n], sets[n:], False, percent, labels)
    _, holder, which = np.unique(labels, return_index=True, return_inverse=True)
    return pa.table({"u": names, "v": names[holder[which]]})


def _compare(parts: DataFrame, percent: int, inner: bool) -> DataFrame:
    """The edges found in each group of (cluster, a, b)."""
    return parts.groupBy("cluster", "a", "b").applyInArrow(
        lambda table: _link_parts(table, percent, inner), "u long, v long")


def _members(docs: DataFrame, key: str, sets: DataFrame, clusters: DataFrame, size: int) -> DataFrame:
    """The whole sets of all clusters, each in a part of its cluster."""
    members = clusters.join(sets.select("set_name", "holder", "n"), "set_name")
    parts = members.groupBy("cluster").agg(F.ceil(F.sum("n") / PART_GRAMS).cast("int").alias("parts"))
    chosen = stored(members.join(parts, "cluster").select(
        F.col(f"holder.{key}").alias("key"), F.col("holder.text_name").alias("name"), "set_name", "cluster", "parts",
        F.expr("cast(pmod(hash(set_name), parts) as int)").alias("part")), "cluster-members")
    texts = likely(with_text_names(docs, key), "text_name", chosen.select(F.col("name").alias("text_name")))
    texts = texts.join(chosen, texts[key].eqNullSafe(chosen["key"]) & (texts["text_name"] == chosen["name"]))
    columns = ["set_name", "cluster", "parts", "part"]

    def run(block: Block) -> dict:
        row, grams = grams_of(words_of(block, lower=True), size)
        bounds, _ = set_names(row, grams, len(block.rows))
        out = {c: block.rows.column(c) for c in columns}
        return out | {"grams": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(grams.view(np.int64)))}

    return map_blocks(texts, ["text", *columns],
                      "set_name long, cluster long, parts int, part int, grams array<long>", run)


def linked_sets(docs: DataFrame, key: str, sets: DataFrame, clusters: DataFrame, size: int, percent: int) -> DataFrame:
    """``(set_name, component)`` of the sets that link with another one, by their whole n-gram sets.

    ``sets`` has a row for each different set: ``set_name``, ``n`` and ``holder``, the
    key and text name of a row that has it.  Linked sets must share a cluster.
    """
    members = stored(_members(docs, key, sets, clusters, size), "whole-sets")
    each = F.sequence(F.lit(0), F.col("parts") - 1)
    others = F.explode(F.when(F.col("part") == 0, each).otherwise(F.array("part")))
    edges = stored(_compare(members.withColumn("a", others).select(
        "cluster", "a", F.lit(0).alias("b"), (F.col("a") == F.col("part")).alias("first"), "set_name",
        F.col("set_name").alias("component"), "grams"), percent, inner=True).where("u != v"), "links")
    groups = stored(components_of(edges), "linked-sets")

    large = members.where("parts > 1").select("set_name", "cluster", F.size("grams").alias("n")).join(
        groups, "set_name", "left").withColumn("component", F.coalesce("component", "set_name"))
    sizes = large.groupBy("cluster", "component").agg(F.sum("n").alias("n"))
    rest = stored(sizes.groupBy("cluster").agg(F.max(F.struct("n", "component")).alias("main"), F.sum("n").alias("n"))
                  .select("cluster", F.col("main.component").alias("main"),
                          F.ceil((F.col("n") - F.col("main.n")) / PART_GRAMS).cast("int").alias("rests"))
                  .where("rests > 0"), "unlinked-sets")
    if rest.isEmpty():
        return groups
    left = members.join(rest, "cluster").join(groups, "set_name", "left").withColumn(
        "component", F.coalesce("component", "set_name"))
    loose = left.where("component != main").select(
        "cluster", F.expr("cast(pmod(hash(set_name), rests) as int)").alias("a"), F.explode(each).alias("b"),
        F.lit(True).alias("first"), "set_name", "component", "grams")
    all_parts = left.select(
        "cluster", F.explode(F.sequence(F.lit(0), F.col("rests") - 1)).alias("a"), F.col("part").alias("b"),
        F.lit(False).alias("first"), "set_name", "component", "grams")
    more = _compare(loose.union(all_parts), percent, inner=False).where("u != v")
    return stored(components_of(edges.union(stored(more, "more-links"))), "linked-sets")


def group_rows(rows: DataFrame, key: str, sets: DataFrame, linked: DataFrame) -> DataFrame:
    """``(key, n_shingles, component_id)`` for every row, given the components of the linked sets."""
    groups = stored(sets.select("set_name", F.col(f"holder.{key}").alias("lowest")).join(linked, "set_name", "left")
                    .select("set_name", "lowest", F.coalesce("component", "set_name").alias("component")), "groups")
    lowest = groups.groupBy("component").agg(F.min("lowest").alias("component_id"))
    labels = stored(groups.join(lowest, "component").select("set_name", "component_id"), "labels")
    return rows.join(labels, "set_name", "left").select(
        key, "n_shingles",
        F.when(F.col("set_name").isNull(), F.col(key)).otherwise(F.col("component_id")).alias("component_id"))


def near_copy_groups(docs: DataFrame, key: str = "doc_id", size: int = SIZE, percent: int = PERCENT) -> DataFrame:
    """``(key, n_shingles, component_id)`` for every row; ``key`` is a long column.

    ``component_id`` is the smallest key of the row's group.  Empty and null
    texts link with nothing.  Rows of equal text are one set, so a text's copies
    cost no more than one.
    """
    rows = stored(_prefixes(docs, key, size, percent), "prefixes")
    sets = stored(rows.where("set_name is not null").groupBy("set_name").agg(
        F.min(F.struct(key, "text_name")).alias("holder"), F.first("n_shingles").alias("n"),
        F.first("prefix").alias("prefix")), "sets")
    grams = sets.select("set_name", "n", F.explode("prefix").alias("gram"))
    clusters = stored(components_of(_cluster_edges(grams, percent)).withColumnRenamed("component", "cluster"), "clusters")
    return group_rows(rows, key, sets, linked_sets(docs, key, sets, clusters, size, percent))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-copy group of every document."""
    return near_copy_groups(documents(spark, folder), size=4, percent=85)


def one_of_each_group(docs: DataFrame, size: int = SIZE, percent: int = PERCENT) -> DataFrame:
    """The documents without near copies: the first row of each group stays, with all its columns."""
    key = free_name(docs, "row")
    rows = stored(docs.withColumn(key, F.monotonically_increasing_id()), "rows")
    first = near_copy_groups(rows.select(key, "text"), key, size, percent).where(
        F.col(key) == F.col("component_id")).select(key)
    return rows.join(stored(first, "first-rows"), key, "left_semi").select(*[F.col(f"`{c}`") for c in docs.columns])
