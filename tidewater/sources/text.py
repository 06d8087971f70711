"""Delimited text sources and sinks.

* :func:`read_typed` - positional names and declared types, header skipped
* :func:`read_inferred` - names from the header, types inferred
* :func:`read_float_matrix` - every column one floating type (keys excepted)
* :func:`read_by_header_rules` - types chosen from header names by rule
* :func:`read_monthly_files` - files with differing headers, conformed then unioned
* :func:`read_loan_performance`, :func:`read_loan_acquisition`, :func:`read_seller_names`
* :func:`lines_by_position`, :func:`lines_by_name` - tables of whole text files, a file a row
* :func:`column_types` - names, types and missing values of unfamiliar files
* :func:`write_csv` - a headered CSV folder, one part file per task

All readers are lazy Spark scans split by file blocks, so large files are
read in parallel; projections after the read prune columns at parse time.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.operators.flows import FLOW_FLOAT_COLUMNS, FLOW_TEXT_COLUMNS, schema_from_header

_TYPE_NAMES = {
    "bigint": T.LongType(), "int": T.IntegerType(), "smallint": T.ShortType(),
    "tinyint": T.ByteType(), "double": T.DoubleType(), "float": T.FloatType(),
    "string": T.StringType(), "date": T.DateType(), "timestamp_ntz": T.TimestampNTZType(),
    "boolean": T.BooleanType(),
}


def struct_of(columns: Sequence[tuple[str, str]]) -> T.StructType:
    return T.StructType([T.StructField(n, _TYPE_NAMES[t], True) for n, t in columns])


def read_typed(spark: SparkSession, path: str | Sequence[str], schema: T.StructType,
               sep: str = ",", columns: Sequence[str] | None = None,
               mode: str = "PERMISSIVE", null_value: str | None = None) -> DataFrame:
    """Delimited text with positional names and declared types; the header line is skipped.

    ``PERMISSIVE`` turns unparseable fields into nulls and tolerates extra
    trailing fields; ``columns`` keeps a subset (pruned while parsing).
    """
    reader = spark.read.schema(schema).option("header", True).option("sep", sep) \
        .option("mode", mode).option("enforceSchema", True)
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    df = reader.csv(path)
    return df.select(*columns) if columns else df


def read_inferred(spark: SparkSession, path: str | Sequence[str], sep: str = ",") -> DataFrame:
    """Names from the header, types inferred from the data (an extra pass over it)."""
    return spark.read.option("header", True).option("sep", sep).option("inferSchema", True).csv(path)


def header_names(spark: SparkSession, path: str | Sequence[str], sep: str = ",") -> list[str]:
    """Column names from the header line, without reading the data."""
    return spark.read.option("header", True).option("sep", sep).csv(path).columns


def read_float_matrix(spark: SparkSession, path: str | Sequence[str], sep: str = ",",
                      names: Sequence[str] | None = None, ncols: int | None = None,
                      dtype: T.DataType = T.FloatType(),
                      keys: Mapping[str, T.DataType] | None = None) -> DataFrame:
    """Every column as one floating type, named by the header or ``feature_i``.

    ``keys`` names row-key columns that keep an exact type (e.g. a 64-bit id).
    """
    keys = dict(keys or {})
    if names is None:
        names = [f"feature_{i}" for i in range(ncols)] if ncols else header_names(spark, path, sep)
    schema = T.StructType([T.StructField(n, keys.get(n, dtype), True) for n in names])
    return read_typed(spark, path, schema, sep=sep)


def read_by_header_rules(spark: SparkSession, path: str | Sequence[str], sep: str = "\t",
                         floats: Sequence[str] = FLOW_FLOAT_COLUMNS,
                         texts: Sequence[str] = FLOW_TEXT_COLUMNS,
                         null_value: str | None = "-", date_word: str | None = None) -> DataFrame:
    """Type columns by their header names: the float and text lists win, then
    (optionally) names containing ``date_word`` are dates, the rest 64-bit integers.

    Dotted names such as ``id.orig_h`` become ``id_orig_h``, so they do not
    read as struct fields.
    """
    names = [n.replace(".", "_") for n in header_names(spark, path, sep)]
    schema = schema_from_header(names, floats, texts, date_word)
    return read_typed(spark, path, schema, sep=sep, null_value=null_value)


def header_lines(spark: SparkSession, paths: Sequence[str]) -> dict[str, str]:
    """First line of every file, read in one distributed job.

    A file's first line is the lowest-numbered row of the split that starts
    at byte 0, so no file is opened from the driver.
    """
    lines = (spark.read.text(list(paths))
             .select(F.input_file_name().alias("file"), F.input_file_block_start().alias("start"),
                     F.monotonically_increasing_id().alias("row"), "value")
             .where(F.col("start") == 0)
             .groupBy("file").agg(F.min_by("value", "row").alias("header")))
    return {r.file: r.header for r in lines.collect()}


def read_monthly_files(spark: SparkSession, paths: Sequence[str],
                       conform: Callable[[DataFrame], DataFrame] | None = None,
                       sep: str = ",", infer: bool = False) -> DataFrame:
    """Several monthly files as one table, duplicates kept.

    One CSV scan over files with different column orders would align them by
    position, so files are grouped by their header line (all header lines
    come from one distributed read) and each group is read (and conformed)
    on its own before a by-name union.  ``paths`` may name files or folders.
    """
    groups: dict[str, list[str]] = {}
    for file, header in header_lines(spark, paths).items():
        groups.setdefault(header, []).append(file)
    parts = []
    for _, files in sorted(groups.items()):
        reader = spark.read.option("header", True).option("sep", sep)
        if infer:
            reader = reader.option("inferSchema", True)
        df = reader.csv(files)
        parts.append(conform(df) if conform else df)
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part, allowMissingColumns=conform is None)
    return out


# Column names and types of the loan files (pipe-separated).  Date columns are
# read as text and parsed per column format afterwards.
PERFORMANCE_SCHEMA = [
    ("loan_id", "bigint"), ("monthly_reporting_period", "string"), ("servicer", "string"),
    ("interest_rate", "double"), ("current_actual_upb", "double"), ("loan_age", "double"),
    ("remaining_months_to_legal_maturity", "double"), ("adj_remaining_months_to_maturity", "double"),
    ("maturity_date", "string"), ("msa", "double"), ("current_loan_delinquency_status", "int"),
    ("mod_flag", "string"), ("zero_balance_code", "string"), ("zero_balance_effective_date", "string"),
    ("last_paid_installment_date", "string"), ("foreclosed_after", "string"),
    ("disposition_date", "string"), ("foreclosure_costs", "double"),
    ("prop_preservation_and_repair_costs", "double"), ("asset_recovery_costs", "double"),
    ("misc_holding_expenses", "double"), ("holding_taxes", "double"), ("net_sale_proceeds", "double"),
    ("credit_enhancement_proceeds", "double"), ("repurchase_make_whole_proceeds", "double"),
    ("other_foreclosure_proceeds", "double"), ("non_interest_bearing_upb", "double"),
    ("principal_forgiveness_upb", "double"), ("repurchase_make_whole_proceeds_flag", "string"),
    ("foreclosure_principal_write_off_amount", "double"), ("servicing_activity_indicator", "string"),
]

ACQUISITION_SCHEMA = [
    ("loan_id", "bigint"), ("orig_channel", "string"), ("seller_name", "string"),
    ("orig_interest_rate", "double"), ("orig_upb", "bigint"), ("orig_loan_term", "bigint"),
    ("orig_date", "string"), ("first_pay_date", "string"), ("orig_ltv", "double"),
    ("orig_cltv", "double"), ("num_borrowers", "double"), ("dti", "double"),
    ("borrower_credit_score", "double"), ("first_home_buyer", "string"), ("loan_purpose", "string"),
    ("property_type", "string"), ("num_units", "bigint"), ("occupancy_status", "string"),
    ("property_state", "string"), ("zip", "bigint"), ("mortgage_insurance_percent", "double"),
    ("product_type", "string"), ("coborrow_credit_score", "double"),
    ("mortgage_insurance_type", "double"), ("relocation_mortgage_indicator", "string"),
]

SELLER_NAMES_SCHEMA = [("seller_name", "string"), ("new", "string")]


def read_loan_performance(spark: SparkSession, path: str | Sequence[str], sep: str = "|") -> DataFrame:
    """The 31-column monthly performance file, date columns still text."""
    return read_typed(spark, path, struct_of(PERFORMANCE_SCHEMA), sep=sep)


def read_loan_acquisition(spark: SparkSession, path: str | Sequence[str], sep: str = "|") -> DataFrame:
    """The 25-column origination file; a 26th trailing field, if present, is ignored."""
    return read_typed(spark, path, struct_of(ACQUISITION_SCHEMA), sep=sep, mode="PERMISSIVE")


def read_seller_names(spark: SparkSession, path: str | Sequence[str], sep: str = "|") -> DataFrame:
    """The raw-to-canonical seller name lookup."""
    return read_typed(spark, path, struct_of(SELLER_NAMES_SCHEMA), sep=sep)


# Commas outside double quotes.
_COMMA = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'


def _typed(text: Column, dtype: T.DataType, null_value: str | None = None) -> Column:
    """A field as its type; null if it is empty, the null marker or unreadable."""
    missing = (text == "") if null_value is None else text.isin("", null_value)
    kept = F.when(~missing, text)
    return kept if isinstance(dtype, T.StringType) else kept.try_cast(dtype)


def _fields(line: Column, sep: str) -> Column:
    """The fields of a line; with commas, double quotes may enclose a field."""
    if sep != ",":
        return F.split(line, re.escape(sep))
    return F.transform(F.split(line, _COMMA), lambda x: F.when(
        x.rlike('^".*"$'), F.replace(F.substr(x, F.lit(2), F.length(x) - 2), F.lit('""'), F.lit('"'))).otherwise(x))


def _named_lines(files: DataFrame, names: Column) -> DataFrame:
    """Lines with a text, each with its kind, its number in its file and the file's column names.

    The names are taken before the file is cut: otherwise each line would carry
    the whole file with it, for its names to be found later.
    """
    return (files.select("kind", "content", names.alias("names"))
            .select("kind", "names", F.posexplode(F.split("content", "\n")).alias("n", "line")).where("line != ''"))


def lines_by_position(files: DataFrame, kind: str, schema: T.StructType, sep: str = "|") -> DataFrame:
    """The lines of all files of a kind as one table, fields taken by position.

    ``files`` has a row for each text file, with its kind and content.  The
    first line of each file is skipped, further fields are ignored and missing
    ones are null.
    """
    lines = (files.where(F.col("kind") == kind).select(F.posexplode(F.split("content", "\n")).alias("n", "line"))
             .where("n > 0 and line != ''").select(F.split("line", re.escape(sep)).alias("fields")))
    return lines.select(*[_typed(F.get("fields", F.lit(i)), f.dataType).alias(f.name) for i, f in enumerate(schema)])


def lines_by_name(files: DataFrame, kind: str, schema: T.StructType, sep: str = "\t",
                  null_value: str | None = None) -> DataFrame:
    """As :func:`lines_by_position`, with fields found by the names in each file's first line.

    Dots in names count as underscores.  Commas and doubled quotes may stand in
    double quotes if the separator is a comma.
    """
    header = _fields(F.replace(F.substring_index("content", "\n", 1), F.lit("."), F.lit("_")), sep)
    lines = (_named_lines(files.where(F.col("kind") == kind), header).where("n > 0")
             .select("names", _fields(F.col("line"), sep).alias("fields")))
    return lines.select(*[
        _typed(F.get("fields", (F.array_position("names", f.name) - 1).cast("int")), f.dataType, null_value).alias(f.name)
        for f in schema])


def column_types(files: DataFrame, separators: Mapping[str, str], null_value: str = "-") -> DataFrame:
    """The type of every column of delimited files, judged by all of its values.

    ``files`` has a row for each text file, with its kind and content, and
    ``separators`` the separator of each kind.  Returns kind, column_name,
    column_type (bigint, double or string), present and missing.  Columns are
    matched by header name; a value is missing if it is empty, the null marker
    or absent from its line or file.  A column without values is a string.
    """
    files = files.where(F.col("kind").isin(*separators)).select("kind", "content")

    def fields(line: Column) -> Column:
        return F.coalesce(*[F.when(F.col("kind") == k, _fields(line, sep)) for k, sep in separators.items()])

    lines = _named_lines(files, fields(F.substring_index("content", "\n", 1)))
    # The header line stands for a row without values, so each column is listed.
    values = F.when(F.col("n") > 0, fields(F.col("line"))).otherwise(F.array().cast("array<string>"))
    cells = (lines.select("kind", "names", values.alias("values"))
             .select("kind", F.inline(F.arrays_zip("names", "values"))).where("names is not null")
             .select("kind", F.col("names").alias("column_name"),
                     F.when(~F.col("values").isin("", null_value), F.col("values")).alias("value")))
    whole = F.when(F.col("value").isNotNull(),
                   F.col("value").rlike(r"^-?[0-9]+\z") & F.col("value").try_cast("bigint").isNotNull())
    number = F.col("value").rlike(r"^-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z")
    found = cells.groupBy("kind", "column_name").agg(
        F.count("value").alias("present"), F.bool_and(whole).alias("whole"), F.bool_and(number).alias("number"))
    totals = lines.where("n > 0").groupBy("kind").agg(F.count(F.lit(1)).alias("lines"))
    return found.join(totals, "kind", "left").select(
        "kind", "column_name", F.when(F.col("whole"), "bigint").when(F.col("number"), "double").otherwise("string")
        .alias("column_type"), "present", (F.coalesce("lines", F.lit(0)) - F.col("present")).alias("missing"))


def write_csv(df: DataFrame, path: str, sep: str = ",", mode: str = "errorifexists") -> str:
    """Write a CSV folder: one header line per part file, no index column.

    Text is written exactly: leading and trailing blanks are kept.
    """
    (df.write.mode(mode).option("header", True).option("sep", sep)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))
    return path
