"""Device-hour traffic maintained continuously over a flow-log stream.

The stream reads flow-log files as they land (oldest first).  Each micro-batch
is labelled and summed per (mac, category_id, hour) on its own, and these
partial sums are written; the totals are the sums of all partial sums.

Late rows: a row of any age - including a re-delivered copy logged days later -
is counted in the bucket of its own hour, without state or a watermark, so the
totals always equal the batch job over the same rows, however they are cut into
files or batches.

Exactly-once: offsets live in the query's checkpoint; each micro-batch's sums
are written to a folder named by its batch id, in a fresh attempt sub-folder.  A
batch replayed after a restart carries the same rows, so reading one complete
attempt per batch counts every row once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.operators import flows
from tidewater.rounds import _hadoop
from tidewater.session import fresh_work_dir, table_path
from tidewater.sources.tables import read_table

KEY = ["mac", "category_id", "hour_time_bin"]
SUMS = ["bytes", "pkts", "ip_bytes"]
# Files in one micro-batch at most.
FILES_PER_BATCH = 1000


def _batch_writer(labels: DataFrame, output: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        endpoints = flows.explode_endpoints(flows.label_endpoints(flows.type_by_header_rules(batch), labels))
        path = f"{output}/batch={batch_id:09d}/attempt-{uuid.uuid4().hex}"
        flows.hourly_device_traffic(flows.keep_labelled(endpoints)).write.mode("errorifexists").parquet(path)
    return write


def start_device_hour_stream(spark: SparkSession, source: str, labels: DataFrame,
                             checkpoint: str, output: str, available_now: bool = True,
                             files_per_trigger: int = FILES_PER_BATCH) -> StreamingQuery:
    """Start the stream over flow-log parquet files under ``source`` (a folder,
    or a single file whose folder is watched for that name).

    With ``available_now`` the query consumes what is there and stops;
    otherwise it keeps polling for new files.  Restarting with the same
    ``checkpoint`` and ``output`` resumes where it stopped.
    """
    schema = spark.read.parquet(source).schema
    reader = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger)
              .option("latestFirst", False))
    p, fs = _hadoop(spark, source)
    if not fs.getFileStatus(p).isDirectory():
        # A single-file table: watch its folder for that file name.
        reader = reader.option("pathGlobFilter", p.getName())
        source = p.getParent().toString()
    writer = (reader.parquet(source).writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(_batch_writer(labels, output)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def committed_batches(spark: SparkSession, output: str) -> list[str]:
    """One complete attempt folder per written batch."""
    base, fs = _hadoop(spark, output)
    if not fs.exists(base):
        return []
    jvm = spark.sparkContext._jvm
    chosen = []
    for batch in sorted(fs.listStatus(base), key=lambda s: s.getPath().getName()):
        for attempt in sorted(fs.listStatus(batch.getPath()), key=lambda s: s.getPath().getName()):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(attempt.getPath(), "_SUCCESS")):
                chosen.append(attempt.getPath().toString())
                break
    return chosen


def current_totals(spark: SparkSession, output: str) -> DataFrame:
    """Totals per device-hour over the batches written so far."""
    paths = committed_batches(spark, output)
    if not paths:
        return spark.createDataFrame([], "mac string, category_id bigint, hour_time_bin bigint, "
                                         "bytes bigint, pkts bigint, ip_bytes bigint")
    return spark.read.parquet(*paths).groupBy(*KEY).agg(*[F.sum(c).alias(c) for c in SUMS])


def streaming_device_hour_traffic(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Run the device-hour stream over the whole flow log and return the final totals.

    A run that names the ``work`` folder of a stopped one goes on where that stopped.
    """
    work = work or fresh_work_dir(spark, "device-hour-stream")
    labels = read_table(spark, root, "device_labels")
    query = start_device_hour_stream(spark, table_path(root, "conn_log"), labels,
                                     f"{work}/checkpoint", f"{work}/output")
    query.awaitTermination()
    return current_totals(spark, f"{work}/output")
