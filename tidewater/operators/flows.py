"""Flow-log operators: header-rule typing, endpoint labelling, endpoint rows
and device-hour traffic.

Device labels are a small lookup joined twice (originator and responder);
it is broadcast after a size check, so labelling is a narrow stage.  The two
endpoint rows of a flow come from one scan via ``inline`` of a two-element
array.  The hourly aggregate combines partially on the map side, so one very
active device (a camera originating a tenth of all rows) never lands whole in
one reducer.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.flows import hour_bin
from tidewater.session import DEFAULT_BROADCAST_ROWS, broadcast_if_small

# Header rules for the connection log: these columns are floating point,
# these are text, any other column is a 64-bit integer.
FLOW_FLOAT_COLUMNS = ["ts", "duration"]
FLOW_TEXT_COLUMNS = ["uid", "id_orig_h", "id_resp_h", "proto", "service", "conn_state",
                     "local_orig", "local_resp", "history", "tunnel_parents",
                     "orig_l2_addr", "resp_l2_addr"]
UNSET_MARKER = "-"

LABEL_COLUMNS = ["device", "connection", "category", "category_id"]

ENDPOINT_COLUMNS = ["uid", "side", "ts", "ip", "port", "proto", "service", "duration", "bytes",
                    "pkts", "ip_bytes", "device", "mac", "category", "category_id"]

# Marker values for an endpoint without a device label.
UNLABELLED_CATEGORY_ID = -999
UNLABELLED_TEXT = "none"


def type_for_header(name: str, floats: Iterable[str], texts: Iterable[str],
                    date_word: str | None = None) -> T.DataType:
    """Column type from its header name: the explicit lists win, then (optionally)
    a name containing ``date_word`` is a date, else a 64-bit integer."""
    if name in floats:
        return T.DoubleType()
    if name in texts:
        return T.StringType()
    if date_word and date_word in name:
        return T.DateType()
    return T.LongType()


def schema_from_header(names: Sequence[str], floats: Iterable[str] = FLOW_FLOAT_COLUMNS,
                       texts: Iterable[str] = FLOW_TEXT_COLUMNS,
                       date_word: str | None = None) -> T.StructType:
    floats, texts = set(floats), set(texts)
    return T.StructType([T.StructField(n, type_for_header(n, floats, texts, date_word), True)
                         for n in names])


def type_by_header_rules(df: DataFrame, floats: Iterable[str] = FLOW_FLOAT_COLUMNS,
                         texts: Iterable[str] = FLOW_TEXT_COLUMNS,
                         null_token: str | None = UNSET_MARKER) -> DataFrame:
    """Cast every column to its header-rule type; ``null_token`` text becomes null.

    Works on raw text columns (bad numbers become null) and on already typed
    columns (the casts are no-ops).
    """
    schema = schema_from_header(df.columns, floats, texts)
    exprs = []
    for field in schema.fields:
        c = F.col(f"`{field.name}`")
        if null_token is not None and isinstance(df.schema[field.name].dataType, T.StringType):
            c = F.when(c == F.lit(null_token), F.lit(None)).otherwise(c)
        if df.schema[field.name].dataType != field.dataType:
            c = c.try_cast(field.dataType)
        exprs.append(c.alias(field.name))
    return df.select(*exprs)


def _side_labels(labels: DataFrame, prefix: str) -> DataFrame:
    return labels.select(F.col("mac").alias(f"__{prefix}_mac"),
                         *[F.col(c).alias(f"{prefix}_{c}") for c in LABEL_COLUMNS])


def label_endpoints(flows: DataFrame, labels: DataFrame,
                    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Attach device, connection, category and category id to both endpoints by MAC.

    Left joins on exact MAC text; an unmatched endpoint gets nulls.  A MAC
    listed twice in ``labels`` yields one row per match, as a join does.
    """
    small = broadcast_if_small(labels, max_broadcast_rows) is not labels
    out = flows
    for prefix, key in (("orig", "orig_l2_addr"), ("resp", "resp_l2_addr")):
        side = _side_labels(labels, prefix)
        side = F.broadcast(side) if small else side
        out = out.join(side, F.col(key) == F.col(f"__{prefix}_mac"), "left").drop(f"__{prefix}_mac")
    return out


def _endpoint(side: str) -> Column:
    return F.struct(
        F.col("uid").alias("uid"), F.lit(side).alias("side"), F.col("ts").alias("ts"),
        F.col(f"id_{side}_h").alias("ip"), F.col(f"id_{side}_p").alias("port"),
        F.col("proto").alias("proto"), F.col("service").alias("service"),
        F.col("duration").alias("duration"), F.col(f"{side}_bytes").alias("bytes"),
        F.col(f"{side}_pkts").alias("pkts"), F.col(f"{side}_ip_bytes").alias("ip_bytes"),
        F.col(f"{side}_device").alias("device"), F.col(f"{side}_l2_addr").alias("mac"),
        F.col(f"{side}_category").alias("category"),
        F.col(f"{side}_category_id").alias("category_id"))


def explode_endpoints(labelled: DataFrame) -> DataFrame:
    """Two rows per flow - originator then responder - with side-specific counts."""
    return labelled.select(F.inline(F.array(_endpoint("orig"), _endpoint("resp"))))


def fill_unlabelled(endpoints: DataFrame) -> DataFrame:
    """Missing category id to -999 and missing device and category text to 'none'."""
    return endpoints.withColumns({
        "category_id": F.coalesce(F.col("category_id"), F.lit(UNLABELLED_CATEGORY_ID).cast("long")),
        "device": F.coalesce(F.col("device"), F.lit(UNLABELLED_TEXT)),
        "category": F.coalesce(F.col("category"), F.lit(UNLABELLED_TEXT)),
    })


def keep_labelled(endpoints: DataFrame) -> DataFrame:
    """Endpoint rows of labelled devices, missing text filled with 'none'."""
    return fill_unlabelled(endpoints).where(F.col("category_id") != UNLABELLED_CATEGORY_ID)


def hourly_device_traffic(endpoints: DataFrame) -> DataFrame:
    """Sum of bytes, packets and IP bytes per (mac, category_id, hour bucket); 0 when all null."""
    return (endpoints.groupBy("mac", "category_id", hour_bin(F.col("ts")).alias("hour_time_bin"))
            .agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c)
                   for c in ("bytes", "pkts", "ip_bytes")]))
