"""Capture decoding: encoded frames round-trip; device-hour totals match a
straightforward per-file decode."""

from __future__ import annotations

import collections
import os
import struct

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tidewater.plans import packets
from tidewater.sources.captures import packet_table


def _mac(s):
    return bytes(int(x, 16) for x in s.split(":"))


def _ipv4_frame(src, dst, proto, sport, dport, payload, tcp=True):
    l4 = struct.pack(">HHIIBBHHH", sport, dport, 0, 0, 5 << 4, 0, 0, 0, 0) if tcp \
        else struct.pack(">HHHH", sport, dport, 8 + len(payload), 0)
    ip = struct.pack(">BBHHHBBH4s4s", 0x45, 0, 20 + len(l4) + len(payload), 0, 0, 64, proto, 0,
                     bytes(src), bytes(dst))
    return _mac("02:00:00:00:00:02") + _mac("02:00:00:00:00:01") + b"\x08\x00" + ip + l4 + payload


def _capture(frames, cut_last=False):
    out = struct.pack("<IHHiIII", 0xA1B2C3D4, 2, 4, 0, 0, 256, 1)
    for i, (frame, wire) in enumerate(frames):
        cap = frame[:256]
        out += struct.pack("<IIII", 1000 + i, 250 * i, len(cap), wire) + cap
    if cut_last:
        out += struct.pack("<IIII", 5000, 0, 60, 60) + b"\x00" * 10
    return out


def test_encoded_frames_round_trip(spark):
    # Made-up frames for the test: TCP, UDP, ARP, a frame cut inside the IP
    # header, a snap-length cut, and a partial trailing record.
    tcp = _ipv4_frame([10, 0, 0, 1], [10, 0, 0, 2], 6, 1234, 80, b"hello")
    udp = _ipv4_frame([10, 0, 0, 3], [10, 0, 0, 4], 17, 53, 5353, b"dns?", tcp=False)
    arp = _mac("ff:ff:ff:ff:ff:ff") + _mac("02:00:00:00:00:09") + b"\x08\x06" + b"\x00" * 28
    short = tcp[:20]
    big = _ipv4_frame([10, 0, 0, 5], [10, 0, 0, 6], 6, 1, 2, b"x" * 500)
    content = _capture([(tcp, len(tcp)), (udp, len(udp)), (arp, len(arp)), (short, len(tcp)),
                        (big, len(big))], cut_last=True)
    files = spark.createDataFrame([("mem:/a.pcap", bytearray(content))], "path string, content binary")
    rows = packet_table(files).orderBy("frame_index").collect()
    assert len(rows) == 5
    r0, r1, r2, r3, r4 = rows
    assert (r0.ts_us, r1.ts_us) == (1000 * 1_000_000, 1001 * 1_000_000 + 250)
    assert (r0.src_mac, r0.dst_mac, r0.ethertype) == ("02:00:00:00:00:01", "02:00:00:00:00:02", 2048)
    assert (r0.src_ip, r0.dst_ip, r0.ip_proto, r0.src_port, r0.dst_port) == \
        ("10.0.0.1", "10.0.0.2", 6, 1234, 80)
    assert bytes(r0.payload) == b"hello"
    assert (r1.ip_proto, r1.src_port, r1.dst_port, bytes(r1.payload)) == (17, 53, 5353, b"dns?")
    assert (r2.ethertype, r2.src_ip, r2.src_port, r2.payload) == (2054, None, None, None)
    assert (r3.caplen, r3.ethertype, r3.src_ip, r3.ip_proto, r3.src_port) == (20, 2048, None, None, None)
    assert (r4.caplen, r4.wirelen, len(r4.payload)) == (256, len(big), 256 - 54)


def _brute_force(content):
    out = []
    off = 24
    while off + 16 <= len(content):
        sec, usec, cap, wire = struct.unpack_from("<IIII", content, off)
        if off + 16 + cap > len(content):
            break
        frame = content[off + 16: off + 16 + cap]
        macs = [":".join(f"{b:02x}" for b in frame[6:12]) if cap >= 12 else None,
                ":".join(f"{b:02x}" for b in frame[0:6]) if cap >= 6 else None]
        out.append((sec * 1_000_000 + usec, wire, macs))
        off += 16 + cap
    return out


def test_device_hour_bytes_match_brute_force(spark, sf001):
    caps = pq.read_table(os.path.join(sf001, "captures.parquet")).to_pylist()
    labels = {r["mac"] for r in pq.read_table(os.path.join(sf001, "device_labels.parquet")).to_pylist()}
    expect = collections.Counter()
    frames = collections.Counter()
    for cap in caps:
        for ts, wire, macs in _brute_force(cap["content"]):
            for m in macs:
                if m in labels:
                    key = (m, ts // 3_600_000_000)
                    expect[key] += wire
                    frames[key] += 1
    got = {(r.mac, r.hour_time_bin): (r.frames, r.wire_bytes)
           for r in packets.packet_device_hour_bytes(spark, sf001).collect()}
    assert got == {k: (frames[k], expect[k]) for k in expect}
    table = packets.capture_packet_table(spark, sf001)
    assert table.count() == sum(len(_brute_force(c["content"])) for c in caps)
    assert table.where(F.col("caplen") > 256).count() == 0


def test_large_files_are_split_into_bounded_batches(spark):
    frames = [(_ipv4_frame([10, 0, 0, 1], [10, 0, 0, 2], 6, 1000 + i, 80, b"p" * i), 60 + i)
              for i in range(25)]
    files = spark.createDataFrame([("mem:/b.pcap", bytearray(_capture(frames)))],
                                  "path string, content binary")
    rows = packet_table(files, records_per_batch=4).orderBy("frame_index").collect()
    assert [r.frame_index for r in rows] == list(range(25))
    assert [r.src_port for r in rows] == [1000 + i for i in range(25)]


def test_capture_folder_source_matches_table(spark, sf001, tmp_path):
    from tidewater.sources.captures import read_capture_files
    caps = pq.read_table(os.path.join(sf001, "captures.parquet")).to_pylist()
    folder = tmp_path / "caps" / "sub"
    folder.mkdir(parents=True)
    for i, cap in enumerate(caps):
        (folder / f"c{i}.pcap").write_bytes(cap["content"])
    (folder / "notes.txt").write_text("not a capture")
    from_files = packet_table(read_capture_files(spark, str(tmp_path / "caps"))).drop("path")
    from_table = packets.capture_packet_table(spark, sf001).drop("path")
    assert from_files.count() == from_table.count()
    assert from_files.exceptAll(from_table).count() == 0


def test_files_of_one_row_group_are_decoded_by_their_own_tasks(spark, sf001):
    from tidewater.sources.captures import capture_records
    files = spark.read.parquet(os.path.join(sf001, "captures.parquet")).limit(1)
    four = files.unionByName(files).unionByName(files).unionByName(files).coalesce(1)
    assert capture_records(four).rdd.getNumPartitions() == 4


def test_one_large_file_is_decoded_by_many_tasks(spark):
    from tidewater.sources.captures import capture_records
    frames = [(_ipv4_frame([10, 0, 0, 1], [10, 0, 0, 2], 6, i, 80, b"p" * (i % 200)), 60) for i in range(500)]
    content = _capture(frames, cut_last=True)
    files = spark.createDataFrame([("mem:/c.pcap", bytearray(content)), ("mem:/null.pcap", None),
                                   ("mem:/text.pcap", bytearray(b"no capture" * 9))], "path string, content binary")
    found = capture_records(files, part_bytes=2000).withColumn("task", F.spark_partition_id()).cache()
    rows = found.orderBy("frame_index").collect()
    assert [(r.frame_index, r.ts_us, r.wirelen) for r in rows] == [
        (i, ts, wire) for i, (ts, wire, _) in enumerate(_brute_force(content))]
    assert [bytes(r.frame) for r in rows] == [frame[:256] for frame, _ in frames]
    assert found.select("task").distinct().count() > 5
