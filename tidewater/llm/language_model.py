"""Score texts with a log-bilinear language model.

Words (A to Z in lower case) fall into classes: each of the most frequent words
is a class of its own, all others are classed by their last two bytes.  The
model gives the probability of a class after the class before it as a softmax
of the product of two learned vectors and a bias.  Within a class of rarer
words, a word's probability follows its count.

Training is noise-contrastive estimation in numpy.  Spark counts all pairs of
classes in the training texts, so every training word takes part, and the
objective is taken over all pairs with the expected noise instead of a sample.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.text import Block, documents, map_blocks, mix, stored, words_of

OWN_CLASS = 768
ENDING_CLASSES = 256
CLASSES = OWN_CLASS + ENDING_CLASSES + 1
# Counts of this many words at most go to every task (16 bytes each); the other
# words are joined with their counts.
SENT_WORDS = 500_000
DIMENSIONS, NOISE, STEPS, RATE = 32, 8, 150, 0.05
END_WORD = 1


def _tokens(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Names and endings of each text's words with the end of the text, and their bounds."""
    words = words_of(block, lower=True)
    small = np.where((block.data > 64) & (block.data < 91), block.data + 32, block.data).astype(np.uint64)
    last = small[words.ends - 1] * np.uint64(256) + np.where(
        words.ends - words.starts > 1, small[words.ends - 2], 0).astype(np.uint64)
    ending = (mix(last) % np.uint64(ENDING_CLASSES)).astype(np.int64)
    at = words.first[1:]
    return (np.insert(words.names, at, END_WORD).view(np.int64), np.insert(ending, at, 0),
            words.first + np.arange(len(words.first)))


def count_words(docs: DataFrame) -> DataFrame:
    """``(word, ending, times)`` over all texts; the end of a text is a word too."""
    def run(block: Block) -> dict:
        names, ending, _ = _tokens(block)
        names, first, times = np.unique(names, return_index=True, return_counts=True)
        return {"word": names, "ending": ending[first], "times": times}

    return (map_blocks(docs, ["text"], "word long, ending int, times long", run)
            .groupBy("word").agg(F.first("ending").alias("ending"), F.sum("times").alias("times")))


def most_frequent(counts: DataFrame, limit: int) -> pa.Table:
    """The most frequent words, ``limit`` at most; words of about equal counts come together."""
    level = F.floor(F.log2("times") * 8).alias("level")
    levels = sorted(counts.groupBy(level).agg(F.count(F.lit(1)), F.min("times")).collect(), reverse=True)
    least, n = None, 0
    for _, size, times in levels:
        n += size
        if n > limit:
            break
        least = times
    return counts.where(F.col("times") >= least if least else F.lit(False)).orderBy(F.desc("times"), "word").toArrow()


@dataclass
class Model:
    """Word counts and class probabilities, as sent to every task."""

    names: np.ndarray        # sorted
    times: np.ndarray
    classes: np.ndarray      # a frequent word's own class, or -1
    class_log: np.ndarray    # log10 of a class after another
    inside_log: np.ndarray   # log10 of the weight of all words in a class; 0 for one word's own class
    n_words: int
    n_distinct: int


def noise_contrastive(pairs: np.ndarray, seed: int = 0) -> np.ndarray:
    """Natural log of the probability of each class (column) after each class (row)."""
    n = len(pairs)
    unigram = (pairs.sum(axis=0) + 0.5) / (pairs.sum() + 0.5 * n)
    weight = pairs.sum(axis=1, keepdims=True) / max(pairs.sum(), 1)
    seen = (pairs / max(pairs.sum(), 1)).astype(np.float32)
    unseen = (weight * NOISE * unigram).astype(np.float32)
    rng = np.random.default_rng(seed)
    before, after = (rng.normal(0, 0.1, (n, DIMENSIONS)).astype(np.float32) for _ in range(2))
    bias = np.log(unigram).astype(np.float32)
    against = np.log(NOISE * unigram).astype(np.float32)
    moments = [[np.zeros_like(x), np.zeros_like(x)] for x in (before, after, bias)]
    for step in range(1, STEPS + 1):
        data = 1 / (1 + np.exp(np.clip(against - before @ after.T - bias, -60, 60)))
        slope = seen * (1 - data) - unseen * data
        for value, gradient, (mean, square) in zip(
                (before, after, bias), (slope @ after, slope.T @ before, slope.sum(axis=0)), moments):
            mean += 0.1 * (gradient - mean)
            square += 0.01 * (gradient ** 2 - square)
            value += RATE * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-9)
    scores = (before @ after.T + bias).astype(np.float64)
    scores -= scores.max(axis=1, keepdims=True)
    return scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))


def _classes(names: np.ndarray, ending: np.ndarray, known: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, ...]:
    """Each word's class, its place among the known words, and whether it is known."""
    at = np.minimum(np.searchsorted(known, names), max(len(known) - 1, 0))
    hit = known[at] == names if len(known) else np.zeros(len(names), bool)
    classes = np.where(hit, own[at], -1) if len(known) else np.full(len(names), -1)
    return np.where(classes < 0, OWN_CLASS + 1 + ending, classes), at, hit


def fit(docs: DataFrame) -> tuple[Model, DataFrame]:
    """Train on all of ``docs``; returns the model and the stored word counts."""
    counts = stored(count_words(docs), "word-counts")
    n_words, n_distinct = counts.agg(F.sum("times"), F.count(F.lit(1))).first()
    top = most_frequent(counts, SENT_WORDS)
    names, times = (top.column(c).to_numpy() for c in ("word", "times"))
    own = np.full(len(names), -1)
    own[:OWN_CLASS] = np.arange(1, len(own[:OWN_CLASS]) + 1)
    ending = top.column("ending").to_numpy()
    own[names == END_WORD] = 0
    order = np.argsort(names)
    known, own_class = names[order], own[order]

    def run(block: Block) -> dict:
        names, ending, bounds = _tokens(block)
        classes = _classes(names, ending, known, own_class)[0]
        before = np.roll(classes, 1)
        before[bounds[:-1]] = 0
        pairs, times = np.unique(before * CLASSES + classes, return_counts=True)
        return {"pair": pairs, "times": times}

    seen = (map_blocks(docs, ["text"], "pair int, times long", run)
            .groupBy("pair").agg(F.sum("times").alias("times")).toArrow())
    pairs = np.zeros(CLASSES ** 2)
    pairs[seen.column("pair").to_numpy()] = seen.column("times").to_numpy()
    class_log = noise_contrastive(pairs.reshape(CLASSES, CLASSES)) / np.log(10)

    weight = np.zeros(ENDING_CLASSES)
    for e, n, distinct in counts.groupBy("ending").agg(F.sum("times"), F.count(F.lit(1))).collect():
        alone = (own >= 0) & (ending == e)
        weight[e] = n - times[alone].sum() + 0.5 * (distinct - alone.sum())
    inside = np.append(np.zeros(OWN_CLASS + 1), np.log10(weight + 0.5))
    return Model(known, times[order], own_class, class_log.astype(np.float32), inside, n_words or 0, n_distinct), counts


def score(docs: DataFrame, model: Model, counts: DataFrame, key: str = "doc_id") -> DataFrame:
    """``key``, n_tokens, n_known, base_score and score of every text; a null text is empty."""
    def run(block: Block) -> dict:
        names, ending, bounds = _tokens(block)
        classes, at, hit = _classes(names, ending, model.names, model.classes)
        before = np.roll(classes, 1)
        before[bounds[:-1]] = 0
        by_count = np.where(hit, np.log10((model.times[at] if len(model.times) else 0) + 0.5), 0.0)
        logs = model.class_log[before, classes] - model.inside_log[classes] + np.where(classes > OWN_CLASS, by_count, 0)
        rest = np.append(0, np.cumsum(~hit))[bounds]
        return {key: block.rows.column(key), "n_tokens": np.diff(bounds), "n_sent": np.diff(bounds) - np.diff(rest),
                "sent_base": np.add.reduceat(by_count, bounds[:-1]), "sent_score": np.add.reduceat(logs, bounds[:-1]),
                "rest": pa.ListArray.from_arrays(pa.array(rest, pa.int32()), pa.array(names[~hit]))}

    rows = map_blocks(docs, [key, "text"], f"{key} long, n_tokens long, n_sent long, sent_base double, "
                      "sent_score double, rest array<long>", run)
    rows = stored(rows.withColumn("row", F.monotonically_increasing_id()), "scored")
    others = (rows.select("row", F.explode("rest").alias("word")).join(counts.select("word", "times"), "word", "left")
              .groupBy("row").agg(F.count("times").alias("n_rest"),
                                  F.sum(F.log10(F.coalesce("times", F.lit(0)) + 0.5)).alias("rest_log")))
    rest = F.coalesce("rest_log", F.lit(0.0))
    whole = float(np.log10(model.n_words + 0.5 * (model.n_distinct + 1)))
    return rows.join(others, "row", "left").select(
        key, "n_tokens", (F.col("n_sent") + F.coalesce("n_rest", F.lit(0))).alias("n_known"),
        (F.col("sent_base") + rest - F.col("n_tokens") * whole).alias("base_score"),
        (F.col("sent_score") + rest).alias("score"))


def held_out(key: str = "doc_id"):
    """One document in five, by its id, is not trained on."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 1, F.lit(False))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The log10 probability of every document, by the model and by word counts alone."""
    docs = documents(spark, folder)
    model, counts = fit(docs.where(~held_out()))
    return score(docs, model, counts).select(
        "doc_id", held_out().alias("held_out"), "n_tokens", "n_known", F.lit(model.n_words).cast("long").alias("train_tokens"),
        "base_score", "score")
