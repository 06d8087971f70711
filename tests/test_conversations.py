"""Conversations against SQL over all packets of a pair at once."""

from __future__ import annotations

import random

import duckdb
import pytest

from tests.oracle import assert_same_rows
from tidewater.operators.conversations import conversations
from tidewater.plans.packets import PACKET_FLOW_LOG_SQL, packet_flow_log
from tidewater.sources.captures import capture_records, decode_frames

COLUMNS = ("path string, frame_index int, ts_us long, src_mac string, dst_mac string, src_ip string, dst_ip string, "
           "ip_proto int, src_port int, dst_port int, ip_length int")


@pytest.fixture(scope="module")
def packets(spark):
    """Made-up packets with pauses around the gap and many at equal times, most between one pair."""
    rng = random.Random(9)
    rows, at = [], 0
    for i in range(4000):
        at += rng.choice([0, 0, 1, 1_000_000, 20_000_000, 59_999_999, 60_000_000, 60_000_001, 400_000_000])
        ends = [("10.0.0.1", 80), ("10.0.0.2", 5000)] if rng.random() < 0.7 else [
            (f"10.0.0.{rng.randint(1, 3)}", rng.choice([80, 81])) for _ in range(2)]
        rng.shuffle(ends)
        (src, sport), (dst, dport) = ends
        if rng.random() < 0.05:
            sport = None
        rows.append((f"file{rng.randint(1, 3)}", i, at, f"mac-{src}", f"mac-{dst}", src, dst, rng.choice([6, 6, 17]),
                     sport, dport, rng.randint(40, 1500)))
    rng.shuffle(rows)
    return spark.createDataFrame(rows, COLUMNS)


def _duck(packets):
    con = duckdb.connect()
    con.register("packets", packets.toArrow())
    return con


@pytest.mark.parametrize("slice_seconds", [61, 600, 10 ** 6])
def test_slices_do_not_change_conversations(packets, slice_seconds):
    got = conversations(packets, slice_seconds=slice_seconds)
    assert assert_same_rows(got, _duck(packets), PACKET_FLOW_LOG_SQL) > 500


def test_captured_packets(spark, sf001):
    files = spark.read.parquet(f"{sf001}/captures.parquet")
    packets = decode_frames(capture_records(files), ip_length=True).drop("payload")
    assert assert_same_rows(packet_flow_log(spark, sf001), _duck(packets), PACKET_FLOW_LOG_SQL) > 10


def test_no_packets(packets):
    assert conversations(packets.limit(0)).count() == 0
