"""Flow-log jobs against SQL oracles, plus endpoint edge cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same_rows
from tidewater.functions.flows import hour_bin
from tidewater.operators import flows
from tidewater.plans import devices as D
from tidewater.sources.text import lines_by_name, struct_of

ORACLE_CASES = [
    (D.flow_log_typed, D.FLOW_LOG_TYPED_SQL),
    (D.flow_endpoint_labels, D.FLOW_ENDPOINT_LABELS_SQL),
    (D.flow_endpoint_rows, D.FLOW_ENDPOINT_ROWS_SQL),
    (D.labelled_endpoint_rows, D.LABELLED_ENDPOINT_ROWS_SQL),
    (D.flow_hour_bins, D.FLOW_HOUR_BINS_SQL),
    (D.device_hour_traffic, D.DEVICE_HOUR_TRAFFIC_SQL),
    (D.label_category_count, D.LABEL_CATEGORY_COUNT_SQL),
    (D.endpoint_null_profile, D.ENDPOINT_NULL_PROFILE_SQL),
    (D.device_hour_split, D.DEVICE_HOUR_SPLIT_SQL),
    (D.device_majority_error_rate, D.DEVICE_MAJORITY_ERROR_RATE_SQL),
]
IDS = [j.__name__ for j, _ in ORACLE_CASES]


@pytest.mark.parametrize("job,sql", ORACLE_CASES, ids=IDS)
def test_matches_oracle(spark, sf001, duck001, job, sql):
    assert assert_same_rows(job(spark, sf001), duck001, sql) > 0


@pytest.mark.parametrize("job,sql", ORACLE_CASES, ids=IDS)
def test_matches_oracle_on_odd_rows(spark, odd, duck_odd, job, sql):
    assert_same_rows(job(spark, odd), duck_odd, sql)


def test_hour_bin_edges(spark):
    df = spark.createDataFrame([(3599.9,), (3600.0,), (-0.5,), (None,)], "ts double")
    assert [r.b for r in df.select(hour_bin(F.col("ts")).alias("b")).collect()] == [0, 1, -1, None]


def test_endpoint_rows_per_labelled_side(spark):
    # Made-up flows and labels for the test: two, one and no labelled endpoints.
    labels = spark.createDataFrame([("cam", "aa", "wired", "camera", 1),
                                    ("plug", "bb", "wireless", "plug", 3)],
                                   "device string, mac string, connection string, category string, "
                                   "category_id bigint")
    cols = ("ts double, uid string, id_orig_h string, id_orig_p bigint, id_resp_h string, "
            "id_resp_p bigint, proto string, service string, duration double, orig_bytes bigint, "
            "resp_bytes bigint, orig_pkts bigint, orig_ip_bytes bigint, resp_pkts bigint, "
            "resp_ip_bytes bigint, orig_l2_addr string, resp_l2_addr string")
    rows = [(1.0, "two", "1.1.1.1", 1, "2.2.2.2", 2, "tcp", "-", None, None, None, 1, 2, 3, 4, "aa", "bb"),
            (2.0, "one", "1.1.1.1", 1, "2.2.2.2", 2, "tcp", "-", None, None, None, 1, 2, 3, 4, "aa", "zz"),
            (3.0, "none", "1.1.1.1", 1, "2.2.2.2", 2, "tcp", "-", None, None, None, 1, 2, 3, 4, "AA", "zz")]
    log = spark.createDataFrame(rows, cols)
    kept = flows.keep_labelled(flows.explode_endpoints(flows.label_endpoints(log, labels)))
    counts = {r.uid: r["count"] for r in kept.groupBy("uid").count().collect()}
    assert counts == {"two": 2, "one": 1}
    assert flows.explode_endpoints(flows.label_endpoints(log, labels)).count() == 6


def test_split_share_and_stability(spark, sf001):
    a = D.device_hour_split(spark, sf001)
    share = a.agg(F.avg(F.col("is_train").cast("double"))).collect()[0][0]
    assert abs(share - 0.7) < 0.05
    b = D.device_hour_split(spark, sf001).repartition(5)
    assert a.exceptAll(b).count() == 0


def test_text_files_with_shuffled_columns(spark, tmp_path):
    # Made-up files for the test: logs that order their columns differently, missing
    # and unreadable fields, a quoted comma, a repeated line and a row without a time.
    files = [
        ("log", "ts\tuid\tid.orig_h\torig_l2_addr\tresp_l2_addr\torig_bytes\torig_pkts\torig_ip_bytes\n"
                "3600.5\ta\t1.1.1.1\taa\tzz\t10\t1\t-\n3600.5\ta\t1.1.1.1\taa\tzz\t10\t1\t-\n"
                "-\tb\t1.1.1.1\taa\tzz\t10\t1\t7\n"),
        ("log", "orig_l2_addr\tresp_l2_addr\tresp_bytes\tresp_pkts\tresp_ip_bytes\tts\n"
                "AA\taa\t5\tmany\t8\t7199\n-\tbb\t1\t1\t1\t1"),
        ("labels", 'category_id,device,mac\n1,"cam, ""front""",aa\n,plug,bb\n'),
        ("notes", "ts\n1\n")]
    spark.createDataFrame(files, "kind string, content string").write.parquet(f"{tmp_path}/flow_files.parquet")
    assert [tuple(r) for r in D.device_text_etl(spark, str(tmp_path)).collect()] == [("aa", 1, 1, 25, 2, 8)]
    labels = lines_by_name(spark.createDataFrame(files, "kind string, content string"), "labels",
                           struct_of(D.LABEL_SCHEMA), sep=",")
    assert labels.first().device == 'cam, "front"'
