"""Document fingerprints from spot signatures, in DataFrame functions alone.

A signature is a common word (an anchor) with the chain of content words that
follows it, so lists leave few marks and prose leaves many.  Anchors within a
chain are passed over.  The start of a line or sentence is an anchor too, so every text with
a word has a signature.  A fingerprint is the sorted set of a text's signatures.
Two fingerprints are compared by the Jaccard index of their sets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.text import documents

# Common words of English, French, German and Spanish.
ANCHORS = (
    "the of and to a in is that it for was on are with as by be this from or an at which "
    "le la les de des du et un une est dans que qui pour par sur au ne pas ce il "
    "der die das den dem und ist ein eine einen einer in zu mit von für auf nicht sich es im "
    "el los las del y en es una con para por se lo su al como más"
).split()
CHAIN = 2
# Anchors in a row that a chain passes over; a further one takes a content word's place in it.
PASSED = 4
# Stands for the start of a line or sentence.
START = "¶"
# Documents that are ordered together to find each one's successor.
BUCKET_DOCS, MOST_BUCKETS = 3000, 1000

_SPACE = r"\x20\x09-\x0D"


def signatures(text: Column) -> Column:
    """The sorted distinct signatures of a text (null: empty); a text without words has none."""
    anchor = f"(?:{'|'.join([START, *sorted(set(ANCHORS))])})(?= )"
    content = f"(?: {anchor}){{0,{PASSED}}}+ [^ ]++"
    # A text may end within a chain.
    chain = f"(?<![^ ])(?=({anchor}{content}{f'(?:{content})?+' * (CHAIN - 1)}))"
    marked = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"(?<=[.!?]) |\n", f" {START} ")
    words = F.trim(F.regexp_replace(F.concat(F.lit(f"{START} "), marked), f"[{_SPACE}]+", " "))
    found = F.regexp_extract_all(words, F.lit(chain), F.lit(1))
    marks = F.transform(found, lambda s: F.hash(F.regexp_replace(s, f" {anchor}", "")))
    return F.when(F.regexp_replace(words, f"[ {START}]+", "") == "", F.array().cast("array<int>")).otherwise(
        F.array_sort(F.array_distinct(marks)))


def likeness(a: Column, b: Column) -> Column:
    """The Jaccard index of two signature sets; two empty sets are alike."""
    common = F.size(F.array_intersect(a, b))
    return F.when(F.size(a) + F.size(b) == 0, 1.0).otherwise(
        common / F.greatest(F.size(a) + F.size(b) - common, F.lit(1)))


def with_next(docs: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """``docs`` with ``next_<column>`` from the next row by ``key``; the first follows the last.

    Rows are dealt into buckets at quantiles of ``key``.  The first row of a
    bucket is also a guest at the end of the bucket before, so each bucket finds
    its successors alone.  Equal keys are ordered by text; rows without a key
    come first.
    """
    n = docs.count()
    count = max(1, min(MOST_BUCKETS, n // BUCKET_DOCS))
    marks = docs.agg(F.percentile_approx(key, [i / count for i in range(count)], 10_000)).first()[0] or [0]
    marks = sorted(set(marks))
    bounds = F.array(*[F.lit(m) for m in marks])
    bucket = F.greatest(F.size(F.filter(bounds, lambda m: m <= F.col(key))), F.lit(1))
    before = F.when(F.col("bucket") == 1, len(marks)).otherwise(F.col("bucket") - 1)
    home = F.struct(F.col("bucket").alias("at"), F.lit(0).alias("guest"))
    guest = F.struct(before.alias("at"), F.lit(1).alias("guest"))
    placed = docs.withColumn("bucket", bucket).withColumn("place", F.explode(
        F.when(F.array_contains(bounds, F.col(key)), F.array(home, guest)).otherwise(F.array(home))))
    order = Window.partitionBy("place.at").orderBy("place.guest", F.col(key).asc_nulls_first(), "text_name")
    return (placed.withColumns({f"next_{c}": F.lead(c).over(order) for c in columns})
            .where("place.guest = 0").drop("bucket", "place"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of its text with the last quarter replaced.

    The replacement is the beginning of the next document.  A null text is
    empty.
    """
    text = F.coalesce("text", F.lit(""))
    docs = documents(spark, folder).select("doc_id", text.alias("text"), F.xxhash64(text).alias("text_name"),
                                           signatures(F.col("text")).alias("marks"))
    quarter = F.floor(F.col("n_chars") / 4).cast("int")
    edited = F.concat(F.substr("text", F.lit(1), F.col("n_chars").cast("int") - quarter),
                      F.substr("next_text", F.lit(1), quarter))
    rows = (with_next(docs, "doc_id", ["text", "marks"])
            .withColumn("n_chars", F.length("text").cast("long"))
            .select("doc_id", "n_chars", edited.alias("edited"), "marks", "next_marks"))
    rows = rows.withColumn("edited_marks", signatures(F.col("edited")))
    return rows.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        F.array_join(F.col("marks").cast("array<string>"), " ").alias("fingerprint"),
        F.array_join(F.col("edited_marks").cast("array<string>"), " ").alias("edited_fingerprint"),
        likeness(F.col("marks"), F.col("edited_marks")).alias("near_edited"),
        likeness(F.col("marks"), F.col("next_marks")).alias("near_next"))
