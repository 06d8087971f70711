"""Delimited text readers and writers: exact round trips against the tables."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.udf import map_batches, map_column
from tidewater.operators import flows
from tidewater.plans import mortgage as M
from tidewater.sources import text
from tidewater.sources.tables import read_table


def test_loan_files_round_trip_through_pipe_text(spark, sf001, tmp_path):
    perf = read_table(spark, sf001, "loan_performance")
    acq = read_table(spark, sf001, "loan_acquisition")
    names = read_table(spark, sf001, "seller_names")
    text.write_csv(perf, str(tmp_path / "perf"), sep="|")
    text.write_csv(acq, str(tmp_path / "acq"), sep="|")
    text.write_csv(names, str(tmp_path / "names"), sep="|")
    perf_back = text.read_loan_performance(spark, str(tmp_path / "perf"))
    acq_back = text.read_loan_acquisition(spark, str(tmp_path / "acq"))
    names_back = text.read_seller_names(spark, str(tmp_path / "names"))
    assert perf_back.exceptAll(perf).count() == 0 and perf.exceptAll(perf_back).count() == 0
    assert acq_back.exceptAll(acq).count() == 0
    assert names_back.exceptAll(names).count() == 0
    from_text = M.build_mortgage_features(perf_back, acq_back, names_back).matrix
    from_tables = M.mortgage_feature_matrix(spark, sf001)
    assert from_text.exceptAll(from_tables).count() == 0


def test_acquisition_tolerates_a_trailing_field(spark, tmp_path):
    header = "|".join(c for c, _ in text.ACQUISITION_SCHEMA) + "|extra"
    # Made-up origination record for the test, with a 26th trailing field.
    row = "100000000001|R|SOME BANK|6.5|150000|360|01/2000|03/2000|80|80|1|30|700|N|P|SF|1|P|CA|945|0|FRM|0|0|N|X"
    (tmp_path / "acq.txt").write_text(header + "\n" + row + "\n")
    df = text.read_loan_acquisition(spark, str(tmp_path / "acq.txt"))
    r = df.collect()[0]
    assert (r.loan_id, r.seller_name, r.relocation_mortgage_indicator) == (100000000001, "SOME BANK", "N")
    assert len(df.columns) == 25


def test_flow_log_header_rules_from_tab_text(spark, sf001, tmp_path):
    log = read_table(spark, sf001, "conn_log")
    dotted = log.select(*[F.col(c).alias(c.replace("id_", "id.", 1) if c.startswith("id_") else c)
                          for c in log.columns])
    text.write_csv(dotted, str(tmp_path / "conn"), sep="\t")
    back = text.read_by_header_rules(spark, str(tmp_path / "conn"), sep="\t")
    assert back.columns == log.columns
    typed = flows.type_by_header_rules(log)
    assert back.schema == typed.schema
    assert back.exceptAll(typed).count() == 0 and typed.exceptAll(back).count() == 0


def test_header_date_rule_is_optional(spark):
    schema = flows.schema_from_header(["ts", "update_date", "uid", "count"], date_word="date")
    assert [f.dataType for f in schema.fields] == [T.DoubleType(), T.DateType(), T.StringType(),
                                                   T.LongType()]


def test_inferred_and_float_matrix(spark, tmp_path):
    path = str(tmp_path / "m")
    spark.createDataFrame([(1, 2.5, "a"), (2, 3.5, "b")], "x int, y double, z string") \
        .coalesce(1).write.option("header", True).csv(path)
    inferred = text.read_inferred(spark, path)
    assert dict(inferred.dtypes) == {"x": "int", "y": "double", "z": "string"}
    num = str(tmp_path / "n")
    spark.createDataFrame([(1.0, 2.0), (3.0, 4.0)], "a double, b double").coalesce(1) \
        .write.option("header", True).csv(num)
    named = text.read_float_matrix(spark, num)
    assert named.dtypes == [("a", "float"), ("b", "float")]
    numbered = text.read_float_matrix(spark, num, ncols=2, dtype=T.DoubleType())
    assert numbered.columns == ["feature_0", "feature_1"]


def test_map_helpers(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (None,)], "x double")
    double = map_column(lambda s: s * 2, T.DoubleType())
    assert [r.y for r in df.select(double("x").alias("y")).collect()][:2] == [2.0, 4.0]
    out = map_batches(df, lambda b, k: b.assign(y=b["x"] + k), "x double, y double", 10.0)
    assert sorted(r.y for r in out.collect() if r.y == r.y and r.y is not None) == [11.0, 12.0]


def test_monthly_files_with_different_headers(spark, tmp_path):
    from tidewater.operators import cleaning
    # Made-up trip rows for the test, written under two header layouts.
    (tmp_path / "a.csv").write_text("trip_id,pickup_datetime,fare_amount\n1,2016-01-01 00:00:00,5.5\n"
                                    "2,2016-01-02 00:00:00,\n")
    (tmp_path / "b.csv").write_text(" Fare_Amount,tpep_pickup_datetime,Trip_ID\n7.25,2016-02-01 10:00:00,3\n")
    wanted = {"pickup_datetime": T.TimestampNTZType(), "fare_amount": T.FloatType()}
    df = text.read_monthly_files(
        spark, [str(tmp_path / "a.csv"), str(tmp_path / "b.csv")],
        conform=lambda d: cleaning.conform_schema(
            d, wanted, aliases={"tpep_pickup_datetime": "pickup_datetime"},
            keep={"trip_id": T.LongType()}))
    got = sorted((r.trip_id, str(r.pickup_datetime), r.fare_amount) for r in df.collect())
    assert got == [(1, "2016-01-01 00:00:00", 5.5), (2, "2016-01-02 00:00:00", -1.0),
                   (3, "2016-02-01 10:00:00", 7.25)]


def test_column_types_are_judged_by_all_values(spark):
    # Made-up files for the test: columns in different orders, a late letter, a number
    # beyond 64 bits, short lines, a quoted comma and a file with nothing but a header.
    files = spark.createDataFrame([
        ("log", "a\tb.c\tn\n1\t-\t-7\n007\t2.5e3\t08\n-5\t1\n"), ("log", "b.c\ta\n3\n-\tX\n"),
        ("labels", 'name,big\n"x, y",99999999999999999999\n'), ("labels", "empty\n"), ("other", "z\n1\n")],
        "kind string, content string")
    rows = text.column_types(files, {"log": "\t", "labels": ","}).collect()
    assert sorted(map(tuple, rows)) == [
        ("labels", "big", "double", 1, 0), ("labels", "empty", "string", 0, 1), ("labels", "name", "string", 1, 0),
        ("log", "a", "string", 4, 1), ("log", "b.c", "double", 3, 2),
        ("log", "n", "bigint", 2, 3)]


def test_lines_do_not_carry_their_whole_file(spark):
    files = spark.createDataFrame([("log", "a\tb\n1\t2\n")], "kind string, content string")
    schema = text.struct_of([("a", "bigint"), ("b", "bigint")])
    for lines in (text.column_types(files, {"log": "\t"}), text.lines_by_name(files, "log", schema)):
        plan = lines._jdf.queryExecution().sparkPlan().toString()
        kept = [part.split("false")[0] for part in plan.split("Generate posexplode(split(content")[1:]]
        assert kept and not any("content#" in columns for columns in kept)
