"""Device-hour stream: resumes from its checkpoint without double counting."""

from __future__ import annotations

import os
import shutil

import pyarrow.parquet as pq
import pytest

from tidewater.plans.devices import device_hour_traffic
from tidewater.sources.tables import read_table
from tidewater.streaming.device_traffic import current_totals, start_device_hour_stream


def test_stream_restart_matches_batch(spark, sf001, tmp_path):
    log = pq.read_table(os.path.join(sf001, "conn_log.parquet"))
    staged = tmp_path / "staged"
    staged.mkdir()
    chunk = (log.num_rows + 3) // 4
    files = []
    for i in range(4):
        f = staged / f"part-{i}.parquet"
        pq.write_table(log.slice(i * chunk, chunk), f)
        os.utime(f, (1_000_000 + i, 1_000_000 + i))
        files.append(f)
    source = tmp_path / "source"
    source.mkdir()
    labels = read_table(spark, sf001, "device_labels")
    checkpoint, output = str(tmp_path / "ckpt"), str(tmp_path / "out")

    for f in files[:2]:
        shutil.copy2(f, source / f.name)
    start_device_hour_stream(spark, str(source), labels, checkpoint, output).awaitTermination()
    partial = current_totals(spark, output).count()

    for f in files[2:]:
        shutil.copy2(f, source / f.name)
    start_device_hour_stream(spark, str(source), labels, checkpoint, output).awaitTermination()
    # Running again with nothing new must not change the totals.
    start_device_hour_stream(spark, str(source), labels, checkpoint, output).awaitTermination()

    streamed = current_totals(spark, output)
    batch = device_hour_traffic(spark, sf001)
    assert 0 < partial <= batch.count()
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0
    assert batch.exceptAll(streamed).count() == 0


@pytest.mark.parametrize("files_per_trigger", [1, 2, 1000])
def test_late_rows_count_however_files_are_batched(spark, tmp_path, files_per_trigger):
    # Made-up flows for the test: later files hold rows hours and days behind the
    # newest one already seen, which must still count in their own hours.
    import pyarrow as pa
    labels = spark.createDataFrame([("cam", "aa", "wired", "camera", 1)],
                                   "device string, mac string, connection string, category string, "
                                   "category_id bigint")
    def rows(ts_list):
        n = len(ts_list)
        return pa.table({
            "ts": ts_list, "uid": [f"u{t}" for t in ts_list], "id_orig_h": ["1.1.1.1"] * n,
            "id_orig_p": [1] * n, "id_resp_h": ["2.2.2.2"] * n, "id_resp_p": [2] * n,
            "proto": ["tcp"] * n, "service": ["-"] * n, "duration": [1.0] * n,
            "orig_bytes": [10] * n, "resp_bytes": [5] * n, "orig_pkts": [1] * n,
            "orig_ip_bytes": [40] * n, "resp_pkts": [1] * n, "resp_ip_bytes": [30] * n,
            "orig_l2_addr": ["aa"] * n, "resp_l2_addr": ["zz"] * n})
    source = tmp_path / "src"
    source.mkdir()
    batches = [[3600.0 * 100], [3600.0 * 102], [3600.0 * 102 - 5400.0], [3600.0, 3600.0 * 100]]
    for i, b in enumerate(batches):
        f = source / f"f{i}.parquet"
        pq.write_table(rows(b), f)
        os.utime(f, (2_000_000 + i, 2_000_000 + i))
    out = str(tmp_path / "out")
    start_device_hour_stream(spark, str(source), labels, str(tmp_path / "ck"), out,
                             files_per_trigger=files_per_trigger).awaitTermination()
    got = {r.hour_time_bin: r.bytes for r in current_totals(spark, out).collect()}
    assert got == {1: 10, 100: 30, 102: 10}
