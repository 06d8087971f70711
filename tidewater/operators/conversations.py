"""Conversations from single packets.

A conversation is a run of packets of one protocol between the same two
(address, port) endpoints, in either direction, without a pause longer than a
given gap.  Packets are cut by time slices first and joined to pieces of
conversations within each slice; only pieces are compared across slices.  So a
pair of endpoints with a large part of all packets is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PROTOCOLS = {6: "tcp", 17: "udp"}
PAIR = ["ip_proto", "low", "high"]


def _run_number(start: Column, last_end: Column, gap: int, order, group: list[str]) -> Column:
    """Number of the run that a row belongs to: a new one begins after more than ``gap``."""
    begins = F.coalesce(start - last_end > gap, F.lit(True)).cast("int")
    return F.sum(begins).over(Window.partitionBy(*group).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))


def _runs(df: DataFrame, start: str, end: str, gap: int, group: list[str]) -> DataFrame:
    """``df`` with the number of each row's run; rows of a group are in order of ``start`` and then ``first``."""
    order = [start, "first"]
    before = Window.partitionBy(*group).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return df.withColumn("last_end", F.max(end).over(before)).withColumn(
        "run", _run_number(F.col(start), F.col("last_end"), gap, order, group))


def conversations(packets: DataFrame, gap_seconds: int = 60, slice_seconds: int = 600) -> DataFrame:
    """One row per conversation in the columns of a flow log.

    ``packets`` are decoded frames with ``ip_length``; those without IPv4 addresses
    and both ports are left out.  The originator sent the first packet; of packets
    at the same time, the one of the smaller path and frame number is first.
    """
    gap, width = gap_seconds * 1_000_000, slice_seconds * 1_000_000
    source, target = F.struct(F.col("src_ip").alias("ip"), F.col("src_port").alias("port")), F.struct(
        F.col("dst_ip").alias("ip"), F.col("dst_port").alias("port"))
    ended = packets.where("src_ip is not null and dst_ip is not null and src_port is not null and dst_port is not null")
    sides = ended.select(
        "ip_proto", F.least(source, target).alias("low"), F.greatest(source, target).alias("high"),
        F.expr(f"ts_us div {width}").alias("slice"), "ts_us",
        F.struct("ts_us", "path", "frame_index", source.alias("orig"), target.alias("resp"), "src_mac", "dst_mac")
        .alias("first"),
        (source == F.least(source, target)).alias("from_low"), F.coalesce("ip_length", F.lit(0)).alias("bytes"))
    pieces = _runs(sides, "ts_us", "ts_us", gap, [*PAIR, "slice"]).groupBy(*PAIR, "slice", "run").agg(
        F.min("first").alias("first"), F.max("ts_us").alias("end"),
        F.count_if("from_low").alias("low_pkts"), F.count_if(~F.col("from_low")).alias("high_pkts"),
        F.sum(F.when(F.col("from_low"), F.col("bytes")).otherwise(0)).alias("low_bytes"),
        F.sum(F.when(F.col("from_low"), 0).otherwise(F.col("bytes"))).alias("high_bytes"))
    pieces = pieces.drop("run").withColumn("start", F.col("first.ts_us"))
    whole = _runs(pieces, "start", "end", gap, PAIR).groupBy(*PAIR, "run").agg(
        F.min("first").alias("first"), F.max("end").alias("end"),
        *[F.sum(c).cast("long").alias(c) for c in ("low_pkts", "high_pkts", "low_bytes", "high_bytes")])
    low_first = F.col("first.orig") == F.col("low")

    def side(what: str, originator: bool) -> Column:
        low, high = F.col(f"low_{what}"), F.col(f"high_{what}")
        return F.when(low_first, low if originator else high).otherwise(high if originator else low)

    name = F.create_map(*[F.lit(x) for pair in PROTOCOLS.items() for x in pair])
    return whole.select(
        (F.col("first.ts_us") / 1e6).alias("ts"),
        F.col("first.orig.ip").alias("id_orig_h"), F.col("first.orig.port").cast("long").alias("id_orig_p"),
        F.col("first.resp.ip").alias("id_resp_h"), F.col("first.resp.port").cast("long").alias("id_resp_p"),
        name[F.col("ip_proto")].alias("proto"),
        ((F.col("end") - F.col("first.ts_us")) / 1e6).alias("duration"),
        side("pkts", True).alias("orig_pkts"), side("bytes", True).alias("orig_ip_bytes"),
        side("pkts", False).alias("resp_pkts"), side("bytes", False).alias("resp_ip_bytes"),
        F.col("first.src_mac").alias("orig_l2_addr"), F.col("first.dst_mac").alias("resp_l2_addr"))
