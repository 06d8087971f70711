"""Packet jobs: decode capture files, and captured traffic per labelled device-hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.flows import hour_bin_from_micros
from tidewater.session import DEFAULT_BROADCAST_ROWS, broadcast_if_small
from tidewater.operators.conversations import conversations
from tidewater.sources.captures import capture_records, decode_frames, packet_table
from tidewater.sources.tables import read_table


def capture_packet_table(spark: SparkSession, root: str) -> DataFrame:
    """One row per captured frame with header fields and payload."""
    return packet_table(read_table(spark, root, "captures"))


def packet_flow_log(spark: SparkSession, root: str, gap_seconds: int = 60) -> DataFrame:
    """A flow log of the captured packets: one row per conversation, in the columns of the device jobs."""
    packets = decode_frames(capture_records(read_table(spark, root, "captures")), ip_length=True)
    return conversations(packets, gap_seconds)


PACKET_FLOW_LOG_SQL = """
WITH sides AS (
  SELECT *, least((src_ip, src_port), (dst_ip, dst_port)) AS a, greatest((src_ip, src_port), (dst_ip, dst_port)) AS b
  FROM packets WHERE src_port IS NOT NULL AND dst_port IS NOT NULL AND src_ip IS NOT NULL AND dst_ip IS NOT NULL),
gaps AS (
  SELECT *, coalesce(ts_us - lag(ts_us) OVER w > 60000000, true) AS starts
  FROM sides WINDOW w AS (PARTITION BY ip_proto, a, b ORDER BY ts_us, path, frame_index)),
numbered AS (
  SELECT *, sum(CAST(starts AS INT)) OVER (PARTITION BY ip_proto, a, b ORDER BY ts_us, path, frame_index
                                           ROWS UNBOUNDED PRECEDING) AS n FROM gaps),
named AS (
  SELECT *, first_value((src_ip, src_port)) OVER w AS orig, first_value((dst_ip, dst_port)) OVER w AS resp,
         first_value(src_mac) OVER w AS orig_mac, first_value(dst_mac) OVER w AS resp_mac
  FROM numbered WINDOW w AS (PARTITION BY ip_proto, a, b, n ORDER BY ts_us, path, frame_index))
SELECT min(ts_us) / 1e6 AS ts, orig[1] AS id_orig_h, CAST(orig[2] AS BIGINT) AS id_orig_p, resp[1] AS id_resp_h,
       CAST(resp[2] AS BIGINT) AS id_resp_p, CASE ip_proto WHEN 6 THEN 'tcp' ELSE 'udp' END AS proto,
       (max(ts_us) - min(ts_us)) / 1e6 AS duration,
       count(*) FILTER (WHERE (src_ip, src_port) = orig) AS orig_pkts,
       CAST(coalesce(sum(ip_length) FILTER (WHERE (src_ip, src_port) = orig), 0) AS BIGINT) AS orig_ip_bytes,
       count(*) FILTER (WHERE (src_ip, src_port) <> orig) AS resp_pkts,
       CAST(coalesce(sum(ip_length) FILTER (WHERE (src_ip, src_port) <> orig), 0) AS BIGINT) AS resp_ip_bytes,
       orig_mac AS orig_l2_addr, resp_mac AS resp_l2_addr
FROM named GROUP BY ip_proto, a, b, n, orig, resp, orig_mac, resp_mac
"""


def device_hour_bytes(packets: DataFrame, labels: DataFrame,
                      max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Frames and wire bytes per labelled MAC and hour; a frame counts for each
    labelled end (source and destination)."""
    macs = broadcast_if_small(labels.select("mac").distinct(), max_broadcast_rows)
    ends = packets.select(F.explode(F.array("src_mac", "dst_mac")).alias("mac"), "ts_us", "wirelen")
    return (ends.join(macs, "mac", "left_semi")
            .groupBy("mac", hour_bin_from_micros(F.col("ts_us")).alias("hour_time_bin"))
            .agg(F.count(F.lit(1)).alias("frames"), F.sum("wirelen").cast("long").alias("wire_bytes")))


def packet_device_hour_bytes(spark: SparkSession, root: str) -> DataFrame:
    """Captured frames and bytes per labelled device and hour."""
    return device_hour_bytes(capture_packet_table(spark, root), read_table(spark, root, "device_labels"))
