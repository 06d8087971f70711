"""Device-classification jobs over the connection log and the device label file:
typed log, endpoint labels and rows, device-hour traffic, splits and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.flows import hour_bin
from tidewater.operators import flows, splits
from tidewater.sources import text
from tidewater.sources.tables import read_table

DEFAULT_SEED = 42
TRAIN_FRACTION = 0.7


def typed_flows(spark: SparkSession, root: str) -> DataFrame:
    return flows.type_by_header_rules(read_table(spark, root, "conn_log"))


def device_labels(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "device_labels")


def labelled_flows(spark: SparkSession, root: str) -> DataFrame:
    """The log as it is stored (a '-' stays text) with both endpoints' labels."""
    return flows.label_endpoints(read_table(spark, root, "conn_log"), device_labels(spark, root))


def endpoint_rows(spark: SparkSession, root: str) -> DataFrame:
    return flows.explode_endpoints(labelled_flows(spark, root))


def device_hours(spark: SparkSession, root: str) -> DataFrame:
    return flows.hourly_device_traffic(flows.keep_labelled(endpoint_rows(spark, root)))


def flow_log_typed(spark: SparkSession, root: str) -> DataFrame:
    """The connection log typed by its header rules, '-' read as missing."""
    return typed_flows(spark, root)


FLOW_COLUMNS = ["ts", "uid", "id_orig_h", "id_orig_p", "id_resp_h", "id_resp_p", "proto",
                 "service", "duration", "orig_bytes", "resp_bytes", "conn_state", "local_orig",
                 "local_resp", "missed_bytes", "history", "orig_pkts", "orig_ip_bytes",
                 "resp_pkts", "resp_ip_bytes", "tunnel_parents", "orig_l2_addr", "resp_l2_addr"]

_TYPED_SQL = "SELECT " + ", ".join(
    f"nullif({c}, '-') AS {c}" if c in flows.FLOW_TEXT_COLUMNS else c for c in FLOW_COLUMNS
) + " FROM conn_log"

FLOW_LOG_TYPED_SQL = _TYPED_SQL


def flow_endpoint_labels(spark: SparkSession, root: str) -> DataFrame:
    """Device name, connection, category and id for both endpoints of every flow."""
    return labelled_flows(spark, root).select(
        "uid", "ts", "orig_l2_addr", "resp_l2_addr",
        *[f"orig_{c}" for c in flows.LABEL_COLUMNS], *[f"resp_{c}" for c in flows.LABEL_COLUMNS])


_LABELLED_SQL = f"""
labelled AS (
  SELECT f.*, o.device AS orig_device, o.connection AS orig_connection,
         o.category AS orig_category, o.category_id AS orig_category_id,
         r.device AS resp_device, r.connection AS resp_connection,
         r.category AS resp_category, r.category_id AS resp_category_id
  FROM conn_log f
  LEFT JOIN device_labels o ON o.mac = f.orig_l2_addr
  LEFT JOIN device_labels r ON r.mac = f.resp_l2_addr)"""

FLOW_ENDPOINT_LABELS_SQL = f"""
WITH {_LABELLED_SQL}
SELECT uid, ts, orig_l2_addr, resp_l2_addr, orig_device, orig_connection, orig_category,
       orig_category_id, resp_device, resp_connection, resp_category, resp_category_id
FROM labelled
"""


def flow_endpoint_rows(spark: SparkSession, root: str) -> DataFrame:
    """One originator and one responder row per labelled flow; nothing filtered."""
    return endpoint_rows(spark, root)


def _side_sql(side: str) -> str:
    return (f"SELECT uid, '{side}' AS side, ts, id_{side}_h AS ip, id_{side}_p AS port, proto, service, "
            f"duration, {side}_bytes AS bytes, {side}_pkts AS pkts, {side}_ip_bytes AS ip_bytes, "
            f"{side}_device AS device, {side}_l2_addr AS mac, {side}_category AS category, "
            f"{side}_category_id AS category_id FROM labelled")


_ENDPOINTS_SQL = f"endpoints AS ({_side_sql('orig')} UNION ALL {_side_sql('resp')})"

FLOW_ENDPOINT_ROWS_SQL = f"WITH {_LABELLED_SQL}, {_ENDPOINTS_SQL} SELECT * FROM endpoints"


def labelled_endpoint_rows(spark: SparkSession, root: str) -> DataFrame:
    """Endpoint rows of labelled devices, missing device and category text as 'none'."""
    return flows.keep_labelled(endpoint_rows(spark, root))


_KEPT_SQL = """
kept AS (
  SELECT uid, side, ts, ip, port, proto, service, duration, bytes, pkts, ip_bytes,
         coalesce(device, 'none') AS device, mac, coalesce(category, 'none') AS category, category_id
  FROM endpoints WHERE category_id IS NOT NULL)"""

LABELLED_ENDPOINT_ROWS_SQL = f"WITH {_LABELLED_SQL}, {_ENDPOINTS_SQL}, {_KEPT_SQL} SELECT * FROM kept"


def flow_hour_bins(spark: SparkSession, root: str) -> DataFrame:
    """Tumbling one-hour bucket of each flow's start time."""
    return read_table(spark, root, "conn_log").select(
        "uid", "ts", hour_bin(F.col("ts")).alias("hour_time_bin"))


FLOW_HOUR_BINS_SQL = "SELECT uid, ts, CAST(floor(ts / 3600) AS BIGINT) AS hour_time_bin FROM conn_log"


def device_hour_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Bytes, packets and IP bytes per labelled device MAC, category and hour."""
    return device_hours(spark, root)


_HOURS_SQL = """
hours AS (
  SELECT mac, category_id, CAST(floor(ts / 3600) AS BIGINT) AS hour_time_bin,
         CAST(coalesce(sum(bytes), 0) AS BIGINT) AS bytes,
         CAST(coalesce(sum(pkts), 0) AS BIGINT) AS pkts,
         CAST(coalesce(sum(ip_bytes), 0) AS BIGINT) AS ip_bytes
  FROM kept GROUP BY 1, 2, 3)"""

DEVICE_HOUR_TRAFFIC_SQL = (f"WITH {_LABELLED_SQL}, {_ENDPOINTS_SQL}, {_KEPT_SQL}, {_HOURS_SQL} "
                           "SELECT * FROM hours")


def label_category_count(spark: SparkSession, root: str) -> DataFrame:
    """Number of distinct device categories (non-null category ids) in the label file."""
    return device_labels(spark, root).agg(F.count_distinct("category_id").alias("num_class"))


LABEL_CATEGORY_COUNT_SQL = "SELECT count(DISTINCT category_id) AS num_class FROM device_labels"


def endpoint_null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Null counts of every endpoint column before and after filling missing labels."""
    rows = endpoint_rows(spark, root)
    filled = flows.fill_unlabelled(rows)
    counts = rows.agg(
        *[F.count_if(F.col(c).isNull()).alias(f"b_{c}") for c in flows.ENDPOINT_COLUMNS],
        *[F.count_if(filled_col.isNull()).alias(f"a_{c}")
          for c, filled_col in ((c, _filled_expr(c)) for c in flows.ENDPOINT_COLUMNS)])
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"b_{c}").alias("before"),
                 F.col(f"a_{c}").alias("after")) for c in flows.ENDPOINT_COLUMNS])))


def _filled_expr(c: str):
    if c == "category_id":
        return F.coalesce(F.col(c), F.lit(flows.UNLABELLED_CATEGORY_ID))
    if c in ("device", "category"):
        return F.coalesce(F.col(c), F.lit(flows.UNLABELLED_TEXT))
    return F.col(c)


ENDPOINT_NULL_PROFILE_SQL = f"WITH {_LABELLED_SQL}, {_ENDPOINTS_SQL}\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS before, "
    + ("CAST(0 AS BIGINT)" if c in ("category_id", "device", "category")
       else f"count(*) FILTER (WHERE {c} IS NULL)") + " AS after FROM endpoints"
    for c in flows.ENDPOINT_COLUMNS)


def device_hour_split(spark: SparkSession, root: str, seed: int = DEFAULT_SEED,
                      fraction: float = TRAIN_FRACTION) -> DataFrame:
    """Seeded 70/30 assignment of device-hours, a function of (seed, mac, hour) only."""
    hours = device_hours(spark, root)
    return hours.select("mac", "category_id", "hour_time_bin",
                        splits.is_train(seed, fraction, F.col("mac"), F.col("hour_time_bin"))
                        .alias("is_train"))


DEVICE_HOUR_SPLIT_SQL = (
    f"WITH {_LABELLED_SQL}, {_ENDPOINTS_SQL}, {_KEPT_SQL}, {_HOURS_SQL} "
    "SELECT mac, category_id, hour_time_bin, "
    f"CAST(('0x' || substr(md5('{DEFAULT_SEED}:' || mac || ':' || CAST(hour_time_bin AS VARCHAR)), 1, 8))"
    f" AS UBIGINT) / 4294967296e0 < {TRAIN_FRACTION!r} AS is_train FROM hours")


def device_majority_error_rate(spark: SparkSession, root: str) -> DataFrame:
    """Error rate of always predicting the most common category (ties: smallest id)."""
    return majority_error_rate(device_hours(spark, root))


def majority_error_rate(hours: DataFrame, label: str = "category_id") -> DataFrame:
    per_class = hours.groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    return per_class.agg(
        F.sum("n").alias("rows"),
        F.max_by(F.col(label), F.struct(F.col("n"), -F.col(label))).alias("majority_category_id"),
        (F.lit(1.0) - F.max("n") / F.sum("n")).alias("error_rate"))


DEVICE_MAJORITY_ERROR_RATE_SQL = (
    f"WITH {_LABELLED_SQL}, {_ENDPOINTS_SQL}, {_KEPT_SQL}, {_HOURS_SQL}, "
    "per AS (SELECT category_id, count(*) AS n FROM hours GROUP BY 1) "
    "SELECT CAST(sum(n) AS BIGINT) AS rows, arg_max(category_id, n * 1000000 - category_id) "
    "AS majority_category_id, 1 - max(n) / sum(n) AS error_rate FROM per")


LABEL_SCHEMA = [("device", "string"), ("mac", "string"), ("connection", "string"), ("category", "string"),
                ("category_id", "bigint")]


def device_text_etl(spark: SparkSession, root: str) -> DataFrame:
    """Device-hour traffic from tab-separated flow logs and a comma-separated label file.

    Columns are found by their header names and typed by them; files may order
    them differently.  Log rows without a time are left out.
    """
    files = read_table(spark, root, "flow_files")
    log = text.lines_by_name(files, "log", flows.schema_from_header(FLOW_COLUMNS), null_value=flows.UNSET_MARKER)
    labels = text.lines_by_name(files, "labels", text.struct_of(LABEL_SCHEMA), sep=",")
    endpoints = flows.explode_endpoints(flows.label_endpoints(log.where("ts is not null"), labels))
    return flows.hourly_device_traffic(flows.keep_labelled(endpoints))
