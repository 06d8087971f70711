"""Resumable iteration state in the shared checkpoint folder.

Iterative jobs (boosting rounds, connected-component rounds) write the state
of each round as a parquet table under
``<spark.checkpoint.dir>/tidewater-rounds/<job>/<key>/round=NNNNN/<attempt>``.
Writing the table cuts the lineage, so a lost executor recomputes at most one
round, and a stopped job restarts from the newest complete round when it is
run again with the same inputs and parameters (the ``key`` fingerprints
both).  Nothing is ever deleted: every attempt writes a fresh folder, and a
round counts as complete only once its ``_SUCCESS`` marker exists.
"""

from __future__ import annotations

import hashlib
import json
import uuid

from pyspark.sql import DataFrame, SparkSession

from tidewater.session import checkpoint_root, fresh_work_dir


def _hadoop(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def input_fingerprint(spark: SparkSession, *frames: DataFrame) -> list:
    """Paths, sizes and modification times of the files behind ``frames``."""
    out = []
    for df in frames:
        for f in sorted(df.inputFiles()):
            p, fs = _hadoop(spark, f)
            st = fs.getFileStatus(p)
            out.append([f, st.getLen(), st.getModificationTime()])
    return out


def run_key(spark: SparkSession, version: str, params: dict, *frames: DataFrame) -> str:
    """Stable key of a run: algorithm version, parameters and input files."""
    blob = json.dumps({"v": version, "params": params,
                       "inputs": input_fingerprint(spark, *frames)}, sort_keys=True, default=str)
    return hashlib.sha256(blob.encode()).hexdigest()[:24]


class RoundStore:
    """Per-round tables of one run of an iterative job."""

    def __init__(self, spark: SparkSession, job: str, key: str, root: str | None = None):
        self.spark = spark
        self.base = f"{(root or checkpoint_root(spark))}/tidewater-rounds/{job}/{key}"

    def _complete_attempt(self, r: int, part: str) -> str | None:
        folder = f"{self.base}/round={r:05d}"
        p, fs = _hadoop(self.spark, folder)
        if not fs.exists(p):
            return None
        jvm = self.spark.sparkContext._jvm
        for st in sorted(fs.listStatus(p), key=lambda s: s.getPath().getName()):
            marker = jvm.org.apache.hadoop.fs.Path(st.getPath(), f"{part}/_SUCCESS")
            if fs.exists(marker):
                return f"{st.getPath().toString()}/{part}"
        return None

    def last_complete(self, part: str = "state", up_to: int | None = None) -> int | None:
        """Highest round whose ``part`` table finished writing."""
        p, fs = _hadoop(self.spark, self.base)
        if not fs.exists(p):
            return None
        rounds = []
        for st in fs.listStatus(p):
            name = st.getPath().getName()
            if name.startswith("round="):
                r = int(name.split("=", 1)[1])
                if (up_to is None or r <= up_to) and self._complete_attempt(r, part):
                    rounds.append(r)
        return max(rounds) if rounds else None

    def new_attempt(self, r: int) -> str:
        return f"{self.base}/round={r:05d}/attempt-{uuid.uuid4().hex}"

    def write(self, attempt: str, part: str, df: DataFrame) -> DataFrame:
        path = f"{attempt}/{part}"
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.parquet(path)

    def read(self, r: int, part: str = "state") -> DataFrame:
        path = self._complete_attempt(r, part)
        if path is None:
            raise FileNotFoundError(f"round {r} of {self.base} has no complete {part}")
        return self.spark.read.parquet(path)


def materialized(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back, which cuts its lineage."""
    path = fresh_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
