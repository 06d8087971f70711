"""Find licence texts and notices, in DataFrame functions alone.

Stretches of a text are compared to known notices by the Dice coefficient of
their sets of word pairs, wherever they begin and whatever line breaks they hold.

A stretch reaches ``LEAST`` only if its size is close to the notice's and it
holds at least two thirds of the notice's word pairs.  So a text as a whole must
hold as many; all others are put aside at once.  In the few texts that are left,
word pairs that lie as far apart as in the notice show where it begins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.license_texts import NOTICES
from tidewater.llm.text import documents, stored

LEAST = 0.8
# The part of a notice's word pairs that a stretch must hold to reach LEAST.
SHARE = LEAST / (2 - LEAST)


def word_pairs(text: Column) -> Column:
    """Hashes of each two neighbouring words of a text in lower case, without punctuation."""
    words = F.split(F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}.]+|\.(?!\p{N})", " ")), " +")
    return F.element_at(F.transform(F.array(words), lambda w: F.zip_with(
        F.slice(w, 1, F.greatest(F.size(w) - 1, F.lit(0))), F.slice(w, 2, F.size(w)), lambda a, b: F.xxhash64(a, b))), 1)


def notice_table(spark: SparkSession) -> DataFrame:
    """notice (its number), license, pairs and n_pairs (different ones) of every notice."""
    notices = spark.createDataFrame([(i, *n) for i, n in enumerate(NOTICES)], "notice int, license string, text string")
    pairs = notices.select("notice", "license", word_pairs(F.col("text")).alias("pairs"))
    return pairs.withColumn("n_pairs", F.size(F.array_distinct("pairs")))


def possible_notices(text: Column, notices: list) -> Column:
    """The numbers of the notices of which a text holds enough word pairs, wherever they are."""
    every = sorted({pair for n in notices for pair in n.pairs})
    held = F.array_distinct(F.filter(word_pairs(text), lambda pair: pair.isin(every)))
    known = F.array(*[F.struct(F.lit(n.notice).alias("notice"), F.lit(SHARE * n.n_pairs).alias("least"),
                               F.array(*map(F.lit, sorted(set(n.pairs)))).alias("pairs")) for n in notices])
    fewest = min(SHARE * n.n_pairs for n in notices)
    return F.element_at(F.transform(F.array(held), lambda h: F.when(F.size(h) >= fewest, F.transform(F.filter(
        known, lambda n: F.size(F.array_intersect(h, n["pairs"])) >= n["least"]), lambda n: n["notice"]))), 1)


def license_notices(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """``key``, license, first_word, n_words and dice of every notice found: its closest stretch in each row.

    Words are counted from 0.  Where notices overlap by half, the one that shares
    most word pairs counts (ties: the closer one, then the first by name).  Null
    and empty texts have none.
    """
    notices = notice_table(docs.sparkSession)
    # Their number does not depend on the data.
    found = possible_notices(F.col("text"), notices.collect())
    texts = docs.select(F.col(key).alias("row_key"), "text", found.alias("possible")).where(F.size("possible") > 0)
    texts = stored(texts.withColumn("row", F.monotonically_increasing_id()), "notices")

    # Where the notice would begin by each word pair that the text shares with it.
    places = notices.select("notice", "n_pairs", F.size("pairs").alias("length"), F.posexplode("pairs").alias("place", "pair"))
    places = places.groupBy("notice", "n_pairs", "length", "pair").agg(F.min("place").alias("place"))
    shared = (texts.select("row", "possible", F.posexplode(word_pairs(F.col("text"))).alias("at", "pair"))
              .join(F.broadcast(places), "pair").where(F.array_contains("possible", F.col("notice")))
              .withColumn("begin", F.col("at") - F.col("place")))
    # Words put in or left out move the beginning by half a length at most, so two bins in a row hold all of a stretch.
    bin_ = F.floor(F.col("begin") / F.greatest(F.col("length") / 2, F.lit(1)))
    near = (shared.withColumn("bin", F.explode(F.array(bin_, bin_ + 1)))
            .groupBy("row", "notice", "bin", "n_pairs", "length")
            .agg(F.count_distinct("pair").alias("common"), F.mode("begin", True).alias("begin"),
                 F.min("at").alias("from"), F.max("at").alias("to"))
            .where(F.col("common") >= SHARE * F.col("n_pairs")))
    start = F.greatest("begin", F.lit(0))
    stretches = near.select("row", "notice", F.explode(F.array(
        F.struct(start.cast("int").alias("from"), (F.col("length") + F.least("begin", F.lit(0))).cast("int").alias("size")),
        F.struct(F.col("from").cast("int").alias("from"), (F.col("to") - F.col("from") + 1).cast("int").alias("size")))).alias("s"))
    stretches = stretches.select("row", "notice", "s.*").where("size > 0").distinct()

    # The exact coefficient of each stretch.
    by_row = stretches.groupBy("row").agg(F.collect_list(F.struct("notice", "from", "size")).alias("stretches"))
    cut = (texts.join(by_row, "row").select("row", "row_key", word_pairs(F.col("text")).alias("all"), "stretches")
           .select("row", "row_key", F.explode(F.transform("stretches", lambda s: F.struct(
               s["notice"].alias("notice"), s["from"].alias("from"), s["size"].alias("size"),
               F.array_distinct(F.slice("all", s["from"] + 1, s["size"])).alias("held")))).alias("s"))
           .select("row", "row_key", "s.*").join(F.broadcast(notices), "notice")
           .withColumn("common", F.size(F.array_intersect("held", "pairs")))
           .withColumn("dice", 2 * F.col("common") / (F.size("held") + F.col("n_pairs"))).where(F.col("dice") >= LEAST))
    best = cut.groupBy("row", "row_key", "notice", "license").agg(
        F.max(F.struct("dice", "common", (-F.col("from")).alias("before"), "size")).alias("b"))
    best = best.groupBy("row", "row_key").agg(F.collect_list(F.struct(
        "b.common", "b.dice", (-F.col("notice")).alias("order"), "license", (-F.col("b.before")).alias("from"),
        (F.col("b.size") - F.col("b.before")).alias("to"))).alias("found"))

    def covers(other: Column, one: Column) -> Column:
        both = F.least(other["to"], one["to"]) - F.greatest(other["from"], one["from"])
        return (other > one) & (2 * both >= one["to"] - one["from"])

    left = F.filter("found", lambda one: ~F.exists("found", lambda other: covers(other, one)))
    one = best.select("row", "row_key", F.explode(left).alias("f")).groupBy("row", "row_key", "f.license").agg(
        F.max(F.struct("f.dice", (-F.col("f.from")).alias("before"), (F.col("f.to") - F.col("f.from") + 1).alias("n_words"))).alias("b"))
    return one.select(F.col("row_key").alias(key), "license", (-F.col("b.before")).alias("first_word"), "b.n_words", "b.dice")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence notice in the documents."""
    return license_notices(documents(spark, folder))
