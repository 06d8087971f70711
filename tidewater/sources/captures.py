"""Packet capture files to a packet table.

Files are read with the ``binaryFile`` source (or taken from a table with
``path`` and ``content`` columns), one row per file.  Each record header tells
where the next one is, so one quick pass hops through a file and cuts it between
records; its parts are then decoded by many tasks.  Every header field is pulled
out of the frame bytes with native binary expressions (``substr``, ``hex``,
``conv``), inside code generation.

Supported: the classic capture format (microsecond or nanosecond stamps,
either byte order) with Ethernet frames; IPv4 addresses and protocol, and
TCP/UDP ports and payload.  Other link or network layers leave those fields
null.  A trailing partial record is skipped.
"""

from __future__ import annotations

import itertools
import struct
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RECORD_SCHEMA = ("path string, frame_index int, ts_us bigint, caplen int, wirelen int, "
                 "frame binary")

# Magic numbers of the classic capture format: byte order and time resolution.
MAGIC_MICROS = 0xA1B2C3D4
MAGIC_NANOS = 0xA1B23C4D

ETHERTYPE_IPV4 = 0x0800
PROTO_TCP = 6
PROTO_UDP = 17


def read_capture_files(spark: SparkSession, path: str, glob: str = "*.pcap") -> DataFrame:
    """Capture files under ``path`` as rows of (path, modificationTime, length, content)."""
    return (spark.read.format("binaryFile").option("pathGlobFilter", glob)
            .option("recursiveFileLookup", True).load(path))


# A file is cut into parts of about so many bytes, which are decoded apart.
PART_BYTES = 8 << 20
# Parts are decoded one to a task, up to this many tasks.
MOST_TASKS = 10_000
# Records per Arrow batch handed back to Spark, so memory stays bounded
# however large a part is.
RECORDS_PER_BATCH = 8192

_PART_SCHEMA = "path string, first int, byte_order string, nanos boolean, records binary"
_PART = pa.schema([("path", pa.string()), ("first", pa.int32()), ("byte_order", pa.string()), ("nanos", pa.bool_()),
                   ("records", pa.binary())])
_RECORD = pa.schema([("path", pa.string()), ("frame_index", pa.int32()), ("ts_us", pa.int64()), ("caplen", pa.int32()),
                     ("wirelen", pa.int32()), ("frame", pa.binary())])


def _parts(content: memoryview, part_bytes: int) -> Iterator[tuple[int, str, bool, bytes]]:
    """Whole records of a file: number of the first one, byte order, whether stamps are nanoseconds, bytes."""
    if len(content) < 24:
        return
    found = [(order, magic) for order in "<>" if (magic := struct.unpack_from(order + "I", content)[0])
             in (MAGIC_MICROS, MAGIC_NANOS)]
    if not found:
        return
    order, nanos = found[0][0], found[0][1] == MAGIC_NANOS
    captured = struct.Struct(order + "I")
    start = at = 24
    first = index = 0
    while at + 16 <= len(content):
        end = at + 16 + captured.unpack_from(content, at + 8)[0]
        if end > len(content):
            break
        at, index = end, index + 1
        if at - start >= part_bytes:
            yield first, order, nanos, bytes(content[start:at])
            start, first = at, index
    if at > start:
        yield first, order, nanos, bytes(content[start:at])


def _records(part: dict) -> Iterator[tuple]:
    header, data, at, index = struct.Struct(part["byte_order"] + "IIII"), part["records"], 0, part["first"]
    while at < len(data):
        seconds, fraction, caplen, wirelen = header.unpack_from(data, at)
        start = at + 16
        micros = fraction // 1000 if part["nanos"] else fraction
        yield part["path"], index, seconds * 1_000_000 + micros, caplen, wirelen, data[start:start + caplen]
        at, index = start + caplen, index + 1


def _batch(rows: tuple, schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def capture_records(files: DataFrame, records_per_batch: int = RECORDS_PER_BATCH,
                    part_bytes: int = PART_BYTES) -> DataFrame:
    """One row per complete record: path, frame_index, ts_us, caplen, wirelen, frame.

    A first pass hops from record to record and cuts each file between two of
    them; the parts then spread over the tasks, so a large file has many.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content")):
                if content.is_valid:
                    for part in _parts(memoryview(content.as_buffer()), part_bytes):
                        yield _batch(((path.as_py(), *part),), _PART)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                records = _records(batch.slice(i, 1).to_pylist()[0])
                while rows := tuple(itertools.islice(records, records_per_batch)):
                    yield _batch(rows, _RECORD)

    size = F.col("length") if "length" in files.columns else F.length("content")
    tasks = files.agg(F.sum(F.greatest(F.lit(1), F.ceil(size / part_bytes)))).first()[0] or 1
    return (files.select("path", "content").mapInArrow(cut, _PART_SCHEMA)
            .repartition(min(int(tasks), MOST_TASKS)).mapInArrow(decode, RECORD_SCHEMA))


def _u8(frame: Column, offset: Column | int) -> Column:
    pos = (F.lit(offset) if isinstance(offset, int) else offset) + 1
    return F.conv(F.hex(F.substr(frame, pos, F.lit(1))), 16, 10).cast("int")


def _u16(frame: Column, offset: Column | int) -> Column:
    pos = (F.lit(offset) if isinstance(offset, int) else offset) + 1
    return F.conv(F.hex(F.substr(frame, pos, F.lit(2))), 16, 10).cast("int")


def _mac(frame: Column, offset: int) -> Column:
    hexed = F.lower(F.hex(F.substr(frame, F.lit(offset + 1), F.lit(6))))
    return F.regexp_replace(hexed, r"(..)(?!$)", "$1:")


def _ipv4(frame: Column, offset: int) -> Column:
    return F.concat_ws(".", *[_u8(frame, offset + i) for i in range(4)])


def decode_frames(records: DataFrame, ip_length: bool = False) -> DataFrame:
    """Ethernet, IPv4 and TCP/UDP header fields of each record, nulls where not captured.

    With ``ip_length``, the total length from the IPv4 header is a further column.
    """
    frame, caplen = F.col("frame"), F.col("caplen")

    def captured(n: Column | int, value: Column) -> Column:
        return F.when(caplen >= n, value)

    ethertype = captured(14, _u16(frame, 12))
    is_ipv4 = ethertype == ETHERTYPE_IPV4
    ihl = F.col("__ihl")
    l4 = F.lit(14) + ihl * 4
    proto = F.col("ip_proto")
    is_l4 = is_ipv4 & proto.isin(PROTO_TCP, PROTO_UDP) & (ihl >= 5)
    l4_len = F.when((proto == PROTO_TCP) & (caplen >= l4 + 13),
                    F.shiftright(_u8(frame, l4 + 12), 4) * 4) \
        .when((proto == PROTO_UDP) & (caplen >= l4 + 8), F.lit(8))
    payload_start = l4 + F.col("__l4_len")
    return (records
            .withColumn("ethertype", ethertype)
            .withColumn("__ihl", F.when(is_ipv4 & (caplen >= 15), _u8(frame, 14).bitwiseAND(15)))
            .withColumn("ip_proto", F.when(is_ipv4, captured(24, _u8(frame, 23))))
            .withColumn("__l4_len", F.when(is_l4, l4_len))
            .select(
                "path", "frame_index", "ts_us", "caplen", "wirelen",
                captured(12, _mac(frame, 6)).alias("src_mac"),
                captured(6, _mac(frame, 0)).alias("dst_mac"),
                "ethertype",
                F.when(is_ipv4, captured(30, _ipv4(frame, 26))).alias("src_ip"),
                F.when(is_ipv4, captured(34, _ipv4(frame, 30))).alias("dst_ip"),
                "ip_proto",
                F.when(is_l4, captured(l4 + 2, _u16(frame, l4))).alias("src_port"),
                F.when(is_l4, captured(l4 + 4, _u16(frame, l4 + 2))).alias("dst_port"),
                F.when(is_l4 & (F.col("__l4_len") >= 8) & (caplen >= payload_start),
                       F.substr(frame, payload_start + 1, caplen - payload_start)).alias("payload"),
                *([F.when(is_ipv4, captured(18, _u16(frame, 16))).alias("ip_length")] if ip_length else []),
            ))


def packet_table(files: DataFrame, records_per_batch: int = RECORDS_PER_BATCH) -> DataFrame:
    """Capture files (path, content) to one decoded row per captured frame."""
    return decode_frames(capture_records(files, records_per_batch))
