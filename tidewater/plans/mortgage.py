"""Mortgage jobs: typed loan files, delinquency summaries, forward 12-month
labels and the loan-month feature matrix.

The physical shape of the full job (:func:`mortgage_feature_matrix`):
one partial aggregate folds the history to loan-months; one exchange on
``loan_id`` feeds the summary and forward-label windows and the origination
join; one exchange on (loan_id, period) joins them back to the full history;
category dictionaries (checked in size) are broadcast into the final
projection.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import cleaning
from tidewater.operators import loans as L
from tidewater.session import fresh_work_dir
from tidewater.sources import text as text_files
from tidewater.sources.tables import read_table

PERFORMANCE_COLUMNS = [
    "loan_id", "monthly_reporting_period", "servicer", "interest_rate", "current_actual_upb",
    "loan_age", "remaining_months_to_legal_maturity", "adj_remaining_months_to_maturity",
    "maturity_date", "msa", "current_loan_delinquency_status", "mod_flag", "zero_balance_code",
    "zero_balance_effective_date", "last_paid_installment_date", "foreclosed_after",
    "disposition_date", "foreclosure_costs", "prop_preservation_and_repair_costs",
    "asset_recovery_costs", "misc_holding_expenses", "holding_taxes", "net_sale_proceeds",
    "credit_enhancement_proceeds", "repurchase_make_whole_proceeds", "other_foreclosure_proceeds",
    "non_interest_bearing_upb", "principal_forgiveness_upb", "repurchase_make_whole_proceeds_flag",
    "foreclosure_principal_write_off_amount", "servicing_activity_indicator",
]

ACQUISITION_COLUMNS = [
    "loan_id", "orig_channel", "seller_name", "orig_interest_rate", "orig_upb", "orig_loan_term",
    "orig_date", "first_pay_date", "orig_ltv", "orig_cltv", "num_borrowers", "dti",
    "borrower_credit_score", "first_home_buyer", "loan_purpose", "property_type", "num_units",
    "occupancy_status", "property_state", "zip", "mortgage_insurance_percent", "product_type",
    "coborrow_credit_score", "mortgage_insurance_type", "relocation_mortgage_indicator",
]

# Matrix features: performance columns except the key and its date columns,
# then origination columns except the key, seller and dates.
PERFORMANCE_FEATURES = [c for c in PERFORMANCE_COLUMNS
                        if c != "loan_id" and c not in L.PERFORMANCE_DATE_FORMATS]
ACQUISITION_FEATURES = [c for c in ACQUISITION_COLUMNS
                        if c not in ("loan_id", "seller_name") and c not in L.ACQUISITION_DATE_FORMATS]
MATRIX_FEATURES = PERFORMANCE_FEATURES + ACQUISITION_FEATURES


def _perf(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "loan_performance")


def _acq(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "loan_acquisition")


def _parsed_perf(spark: SparkSession, root: str) -> DataFrame:
    return L.parse_dates(_perf(spark, root), L.PERFORMANCE_DATE_FORMATS)


def _months(spark: SparkSession, root: str) -> DataFrame:
    return L.loan_months(_parsed_perf(spark, root))


# ---------------------------------------------------------------- typed files

def loan_performance_parsed(spark: SparkSession, root: str) -> DataFrame:
    """The monthly history with its six date-text columns parsed to DATE."""
    return _parsed_perf(spark, root)


def _date_sql(col: str, fmt: str) -> str:
    pattern = "%m/%d/%Y" if fmt == L.DAY_FORMAT else "%m/%Y"
    return f"CAST(try_strptime(trim({col}), '{pattern}') AS DATE) AS {col}"


LOAN_PERFORMANCE_PARSED_SQL = "SELECT " + ", ".join(
    _date_sql(c, L.PERFORMANCE_DATE_FORMATS[c]) if c in L.PERFORMANCE_DATE_FORMATS else c
    for c in PERFORMANCE_COLUMNS) + " FROM loan_performance"


def loan_acquisition_parsed(spark: SparkSession, root: str) -> DataFrame:
    """Origination records with MM/yyyy text parsed to the first day of the month."""
    return L.parse_dates(_acq(spark, root), L.ACQUISITION_DATE_FORMATS)


LOAN_ACQUISITION_PARSED_SQL = "SELECT " + ", ".join(
    _date_sql(c, L.ACQUISITION_DATE_FORMATS[c]) if c in L.ACQUISITION_DATE_FORMATS else c
    for c in ACQUISITION_COLUMNS) + " FROM loan_acquisition"


def loan_numeric_fill(spark: SparkSession, root: str) -> DataFrame:
    """Every numeric null (and NaN) of the history as -1; text and date text untouched."""
    return cleaning.fill_numeric_nulls(_perf(spark, root))


def _numeric_fill_sql(columns: list[str], text: set[str], table: str, types: dict) -> str:
    parts = []
    for c in columns:
        if c in text:
            parts.append(c)
        else:
            t = types[c]
            inner = f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END" if t == "DOUBLE" else c
            parts.append(f"CAST(coalesce({inner}, -1) AS {t}) AS {c}")
    return f"SELECT {', '.join(parts)} FROM {table}"


_PERF_TEXT = {"monthly_reporting_period", "servicer", "maturity_date", "mod_flag",
              "zero_balance_code", "zero_balance_effective_date", "last_paid_installment_date",
              "foreclosed_after", "disposition_date", "repurchase_make_whole_proceeds_flag",
              "servicing_activity_indicator"}
_PERF_TYPES = {c: ("BIGINT" if c == "loan_id" else "INTEGER" if c == L.STATUS else "DOUBLE")
               for c in PERFORMANCE_COLUMNS}

LOAN_NUMERIC_FILL_SQL = _numeric_fill_sql(PERFORMANCE_COLUMNS, _PERF_TEXT, "loan_performance",
                                          _PERF_TYPES)


# ---------------------------------------------------------------- sellers

def seller_canonical_names(spark: SparkSession, root: str) -> DataFrame:
    """Each loan's raw seller name and its canonical name (null when unmatched)."""
    names = read_table(spark, root, "seller_names")
    return L.canonicalize_sellers(_acq(spark, root).select("loan_id", "seller_name"), names) \
        .select("loan_id", "raw_seller_name", "seller_name")


SELLER_CANONICAL_NAMES_SQL = """
SELECT a.loan_id, a.seller_name AS raw_seller_name, n.new AS seller_name
FROM loan_acquisition a LEFT JOIN seller_names n ON a.seller_name = n.seller_name
"""


def seller_delinquency_rates(spark: SparkSession, root: str) -> DataFrame:
    """Share of loans ever 90 days delinquent per canonical seller."""
    names = read_table(spark, root, "seller_names")
    sellers = L.canonicalize_sellers(_acq(spark, root).select("loan_id", "seller_name"), names)
    flags = L.loan_summary(_months(spark, root)).select("loan_id", "ever_90")
    return (sellers.join(flags, "loan_id", "inner")
            .groupBy(F.col("seller_name").alias("seller"))
            .agg(F.count(F.lit(1)).alias("loans"),
                 F.count_if(F.col("ever_90") == 1).alias("ever_90_loans"))
            .withColumn("ever_90_rate", F.col("ever_90_loans") / F.col("loans")))


_MONTHS_SQL = """
months AS (
  SELECT loan_id, CAST(try_strptime(trim(monthly_reporting_period), '%m/%d/%Y') AS DATE) AS period,
         max(coalesce(current_loan_delinquency_status, -1)) AS max_status,
         min(coalesce(current_actual_upb, 999999999e0)) AS min_balance
  FROM loan_performance WHERE loan_id IS NOT NULL GROUP BY 1, 2)"""

_SUMMARY_SQL = """
summary AS (
  SELECT loan_id,
         CAST(coalesce(max(max_status) >= 1, false) AS TINYINT) AS ever_30,
         CAST(coalesce(max(max_status) >= 3, false) AS TINYINT) AS ever_90,
         CAST(coalesce(max(max_status) >= 6, false) AS TINYINT) AS ever_180,
         coalesce(min(period) FILTER (WHERE max_status >= 1), DATE '1970-01-01') AS delinquency_30,
         coalesce(min(period) FILTER (WHERE max_status >= 3), DATE '1970-01-01') AS delinquency_90,
         coalesce(min(period) FILTER (WHERE max_status >= 6), DATE '1970-01-01') AS delinquency_180
  FROM months GROUP BY loan_id)"""

# Forward label stated as a self-join over the folded months (not a window).
_FORWARD_SQL = """
fwd AS (
  SELECT a.loan_id, a.period, min(b.min_balance) AS upb_12,
         CAST((max(b.max_status) > 3)::INT + (min(b.min_balance) = 0)::INT AS INT) AS delinquency_12
  FROM months a JOIN months b
    ON a.loan_id = b.loan_id
   AND year(b.period) * 12 + month(b.period) BETWEEN year(a.period) * 12 + month(a.period)
                                                 AND year(a.period) * 12 + month(a.period) + 11
  WHERE a.period IS NOT NULL AND b.period IS NOT NULL
  GROUP BY a.loan_id, a.period)"""

SELLER_DELINQUENCY_RATES_SQL = f"""
WITH {_MONTHS_SQL}, {_SUMMARY_SQL}
SELECT n.new AS seller, count(*) AS loans, count(*) FILTER (WHERE s.ever_90 = 1) AS ever_90_loans,
       count(*) FILTER (WHERE s.ever_90 = 1) / count(*) AS ever_90_rate
FROM loan_acquisition a JOIN summary s ON a.loan_id = s.loan_id
LEFT JOIN seller_names n ON a.seller_name = n.seller_name
GROUP BY 1
"""


# ---------------------------------------------------------------- summaries

def loan_ever_flags(spark: SparkSession, root: str) -> DataFrame:
    """Per loan, whether it was ever 30, 90 or 180 days delinquent."""
    return L.loan_summary(_months(spark, root)).select("loan_id", "ever_30", "ever_90", "ever_180")


LOAN_EVER_FLAGS_SQL = f"WITH {_MONTHS_SQL}, {_SUMMARY_SQL} SELECT loan_id, ever_30, ever_90, ever_180 FROM summary"


def loan_delinquency_milestones(spark: SparkSession, root: str) -> DataFrame:
    """First reporting month at 30, 90 and 180 days delinquent, for loans that reached 30."""
    return L.delinquency_milestones(_months(spark, root))


LOAN_DELINQUENCY_MILESTONES_SQL = f"""
WITH {_MONTHS_SQL}, {_SUMMARY_SQL}
SELECT loan_id, delinquency_30, delinquency_90, delinquency_180 FROM summary
WHERE loan_id IN (SELECT loan_id FROM months WHERE max_status >= 1)
"""


def loan_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row per loan: ever flags and first-crossing months (1970-01-01 if never)."""
    return L.loan_summary(_months(spark, root))


LOAN_SUMMARY_SQL = f"WITH {_MONTHS_SQL}, {_SUMMARY_SQL} SELECT * FROM summary"


# ---------------------------------------------------------------- forward label

def loan_forward_label(spark: SparkSession, root: str, horizon: int = 12,
                       status_above: int = 3) -> DataFrame:
    """Per observed loan-month: minimum balance and 0-2 label over the next ``horizon`` months."""
    fwd = L.forward_labels(_months(spark, root), horizon, status_above)
    return fwd.select("loan_id", F.year("period").alias("timestamp_year"),
                      F.month("period").alias("timestamp_month"), "upb_12", "delinquency_12")


LOAN_FORWARD_LABEL_SQL = f"""
WITH {_MONTHS_SQL}, {_FORWARD_SQL}
SELECT loan_id, CAST(year(period) AS INT) AS timestamp_year, CAST(month(period) AS INT) AS timestamp_month,
       upb_12, delinquency_12 FROM fwd
"""


def _labelled_rows(spark: SparkSession, root: str) -> DataFrame:
    perf = _parsed_perf(spark, root)
    return L.attach_labels(perf, L.labelled_months(L.loan_months(perf)))


def loan_month_panel(spark: SparkSession, root: str) -> DataFrame:
    """Each loan-month row with year, month, filled balance and status, and its loan's summary."""
    rows = _labelled_rows(spark, root)
    p = F.col(L.PERIOD)
    return rows.select(
        "loan_id", p.alias("timestamp"), F.year(p).alias("timestamp_year"),
        F.month(p).alias("timestamp_month"),
        F.coalesce(F.col(L.BALANCE), F.lit(L.UNKNOWN_BALANCE)).alias("upb_12"),
        F.coalesce(F.col(L.STATUS), F.lit(L.UNKNOWN_STATUS)).alias("delinquency_12"),
        *L.SUMMARY_COLUMNS)


_ROWS_SQL = """
rows AS (
  SELECT *, CAST(try_strptime(trim(monthly_reporting_period), '%m/%d/%Y') AS DATE) AS period
  FROM loan_performance)"""

LOAN_MONTH_PANEL_SQL = f"""
WITH {_MONTHS_SQL}, {_SUMMARY_SQL}, {_ROWS_SQL}
SELECT r.loan_id, r.period AS timestamp, CAST(year(r.period) AS INT) AS timestamp_year,
       CAST(month(r.period) AS INT) AS timestamp_month,
       coalesce(r.current_actual_upb, 999999999e0) AS upb_12,
       coalesce(r.current_loan_delinquency_status, -1) AS delinquency_12,
       s.ever_30, s.ever_90, s.ever_180, s.delinquency_30, s.delinquency_90, s.delinquency_180
FROM rows r JOIN summary s ON r.loan_id = s.loan_id
WHERE r.loan_id IS NOT NULL AND r.period IS NOT NULL
"""


def loan_history_labelled(spark: SparkSession, root: str) -> DataFrame:
    """Full history rows, numbers filled, with the loan summary and forward label attached."""
    filled = cleaning.fill_numeric_nulls(_labelled_rows(spark, root))
    return filled.select(
        "loan_id", L.PERIOD,
        L.STATUS, L.BALANCE, F.col(L.PERIOD).alias("timestamp"),
        *L.SUMMARY_COLUMNS, "upb_12", "delinquency_12")


LOAN_HISTORY_LABELLED_SQL = f"""
WITH {_MONTHS_SQL}, {_SUMMARY_SQL}, {_FORWARD_SQL}, {_ROWS_SQL}
SELECT r.loan_id, r.period AS monthly_reporting_period,
       coalesce(r.current_loan_delinquency_status, -1) AS current_loan_delinquency_status,
       coalesce(CASE WHEN isnan(r.current_actual_upb) THEN NULL ELSE r.current_actual_upb END, -1e0)
           AS current_actual_upb,
       r.period AS timestamp,
       s.ever_30, s.ever_90, s.ever_180, s.delinquency_30, s.delinquency_90, s.delinquency_180,
       f.upb_12, f.delinquency_12
FROM rows r JOIN summary s ON r.loan_id = s.loan_id
JOIN fwd f ON r.loan_id = f.loan_id AND r.period = f.period
WHERE r.loan_id IS NOT NULL AND r.period IS NOT NULL
"""


def loan_label_counts(spark: SparkSession, root: str) -> DataFrame:
    """Number of loan-month rows carrying forward label 0, 1 and 2."""
    rows = _labelled_rows(spark, root)
    return rows.groupBy("delinquency_12").agg(F.count(F.lit(1)).alias("rows"))


LOAN_LABEL_COUNTS_SQL = f"""
WITH {_MONTHS_SQL}, {_FORWARD_SQL}, {_ROWS_SQL}
SELECT f.delinquency_12, count(*) AS rows
FROM rows r JOIN fwd f ON r.loan_id = f.loan_id AND r.period = f.period
WHERE r.loan_id IS NOT NULL AND r.period IS NOT NULL
GROUP BY 1
"""


def loan_monthly_label_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per reporting month, the share of observed loans whose forward label is positive."""
    fwd = L.forward_labels(_months(spark, root))
    return (fwd.groupBy(F.col("period"))
            .agg(F.count(F.lit(1)).alias("loans"),
                 F.count_if(F.col("delinquency_12") > 0).alias("positive"))
            .withColumn("rate", F.col("positive") / F.col("loans")))


LOAN_MONTHLY_LABEL_RATE_SQL = f"""
WITH {_MONTHS_SQL}, {_FORWARD_SQL}
SELECT period, count(*) AS loans, count(*) FILTER (WHERE delinquency_12 > 0) AS positive,
       count(*) FILTER (WHERE delinquency_12 > 0) / count(*) AS rate
FROM fwd GROUP BY 1
"""


# ---------------------------------------------------------------- acquisition join

def loan_month_acquisition(spark: SparkSession, root: str) -> DataFrame:
    """Origination attributes on every monthly row, numeric nulls -1 on both sides."""
    joined = L.fill_both_and_join(_perf(spark, root), _acq(spark, root))
    return joined.select("loan_id", "monthly_reporting_period", L.BALANCE, L.STATUS,
                         "orig_upb", "borrower_credit_score", "property_state", "seller_name")


LOAN_MONTH_ACQUISITION_SQL = """
SELECT p.loan_id, p.monthly_reporting_period,
       coalesce(CASE WHEN isnan(p.current_actual_upb) THEN NULL ELSE p.current_actual_upb END, -1e0)
           AS current_actual_upb,
       coalesce(p.current_loan_delinquency_status, -1) AS current_loan_delinquency_status,
       a.orig_upb, a.borrower_credit_score, a.property_state, a.seller_name
FROM loan_performance p
LEFT JOIN (SELECT loan_id, coalesce(orig_upb, -1) AS orig_upb,
                  coalesce(CASE WHEN isnan(borrower_credit_score) THEN NULL
                                ELSE borrower_credit_score END, -1e0) AS borrower_credit_score,
                  property_state, seller_name
           FROM loan_acquisition) a ON p.loan_id = a.loan_id
"""


# ---------------------------------------------------------------- category codes

def loan_category_codes(spark: SparkSession, root: str) -> DataFrame:
    """Code dictionary of every text column of the matrix, from both loan files."""
    perf_codes = cleaning.fit_category_codes(_perf(spark, root), L.PERFORMANCE_TEXT_COLUMNS)
    acq_codes = cleaning.fit_category_codes(_acq(spark, root), L.ACQUISITION_TEXT_COLUMNS)
    return perf_codes.unionByName(acq_codes)


def _codes_sql(columns: list[str], table: str) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, v AS value, CAST(dense_rank() OVER (ORDER BY v) - 1 AS INT) AS code "
        f"FROM (SELECT DISTINCT CAST({c} AS VARCHAR) AS v FROM {table} WHERE {c} IS NOT NULL)"
        for c in columns)


LOAN_CATEGORY_CODES_SQL = (_codes_sql(L.PERFORMANCE_TEXT_COLUMNS, "loan_performance")
                           + "\nUNION ALL\n" + _codes_sql(L.ACQUISITION_TEXT_COLUMNS, "loan_acquisition"))


# ---------------------------------------------------------------- feature matrix

@dataclass
class MortgageFeatures:
    """Result of the mortgage job: the matrix and the dictionaries it was encoded with."""
    matrix: DataFrame
    codes: DataFrame
    sellers: DataFrame


def build_mortgage_features(performance: DataFrame, acquisition: DataFrame, seller_names: DataFrame,
                            horizon: int = 12, status_above: int = 3,
                            codes: DataFrame | None = None) -> MortgageFeatures:
    """Performance, acquisition and seller-name tables to a float matrix and a 0/1 label.

    One row per history row with a loan id and a parseable period.  Text
    columns are coded by ``codes`` when given (a dictionary from an earlier
    run, so new data is coded the same way), else by a dictionary fitted on
    the values that occur in this output.
    """
    perf = L.parse_dates(performance, L.PERFORMANCE_DATE_FORMATS).where(
        F.col("loan_id").isNotNull() & F.col(L.PERIOD).isNotNull())
    acq = L.parse_dates(acquisition, L.ACQUISITION_DATE_FORMATS)
    sellers = L.canonicalize_sellers(acq.select("loan_id", "seller_name"), seller_names, None)
    labels = L.labelled_months(L.loan_months(perf), horizon, status_above)
    acq_filled = cleaning.fill_numeric_nulls(acq.drop(*L.ACQUISITION_DATE_FORMATS, "seller_name"))
    loan_rows = labels.join(acq_filled, "loan_id", "left")
    rows = L.attach_labels(cleaning.fill_numeric_nulls(perf), loan_rows)

    if codes is None:
        used_acq = acquisition.join(perf.select("loan_id").distinct(), "loan_id", "left_semi")
        codes = cleaning.fit_category_codes(perf, L.PERFORMANCE_TEXT_COLUMNS).unionByName(
            cleaning.fit_category_codes(used_acq, L.ACQUISITION_TEXT_COLUMNS))
    text = L.PERFORMANCE_TEXT_COLUMNS + L.ACQUISITION_TEXT_COLUMNS
    encoded = cleaning.encode_categories(rows, codes, text)
    label = (F.col("delinquency_12") > 0).cast("int").alias("delinquency_12")
    matrix = L.float_matrix(encoded, ["loan_id", L.PERIOD], MATRIX_FEATURES, label)
    return MortgageFeatures(matrix=matrix, codes=codes, sellers=sellers)


def table_features(spark: SparkSession, root: str) -> MortgageFeatures:
    """Matrix and dictionaries of the loan tables."""
    return build_mortgage_features(_perf(spark, root), _acq(spark, root), read_table(spark, root, "seller_names"))


def mortgage_feature_matrix(spark: SparkSession, root: str) -> DataFrame:
    """45 float features and a 0/1 forward delinquency label per loan-month."""
    return table_features(spark, root).matrix


def _matrix_sql() -> str:
    def code(c: str, src: str) -> str:
        return (f"coalesce((SELECT code FROM codes WHERE column_name = '{c}' "
                f"AND value = CAST({src}.{c} AS VARCHAR)), -1)")

    def num(c: str, src: str) -> str:
        return f"CASE WHEN isnan(CAST({src}.{c} AS DOUBLE)) THEN NULL ELSE {src}.{c} END"

    feats = []
    for c in PERFORMANCE_FEATURES:
        e = code(c, "r") if c in L.PERFORMANCE_TEXT_COLUMNS else num(c, "r")
        feats.append(f"CAST(coalesce(CAST({e} AS FLOAT), -1) AS FLOAT) AS {c}")
    for c in ACQUISITION_FEATURES:
        e = code(c, "a") if c in L.ACQUISITION_TEXT_COLUMNS else num(c, "a")
        feats.append(f"CAST(coalesce(CAST({e} AS FLOAT), -1) AS FLOAT) AS {c}")
    used_rows = "(SELECT * FROM rows WHERE loan_id IS NOT NULL AND period IS NOT NULL)"
    used_acq = f"(SELECT * FROM loan_acquisition WHERE loan_id IN (SELECT loan_id FROM {used_rows}))"
    codes = (_codes_sql(L.PERFORMANCE_TEXT_COLUMNS, used_rows) + "\nUNION ALL\n"
             + _codes_sql(L.ACQUISITION_TEXT_COLUMNS, used_acq))
    return f"""
WITH {_MONTHS_SQL}, {_FORWARD_SQL}, {_ROWS_SQL},
codes AS ({codes})
SELECT r.loan_id, r.period AS monthly_reporting_period, {', '.join(feats)},
       CAST(f.delinquency_12 > 0 AS INT) AS delinquency_12
FROM rows r JOIN fwd f ON r.loan_id = f.loan_id AND r.period = f.period
LEFT JOIN loan_acquisition a ON r.loan_id = a.loan_id
WHERE r.loan_id IS NOT NULL AND r.period IS NOT NULL
"""


MORTGAGE_FEATURE_MATRIX_SQL = _matrix_sql()


def text_features(spark: SparkSession, root: str, codes: DataFrame | None = None) -> MortgageFeatures:
    """Matrix and dictionaries of pipe-delimited files; ``codes`` may come from other loans.

    The files are parsed once into Parquet tables in the shared work folder;
    the steps of the job then read only the columns that they use.
    """
    files = read_table(spark, root, "loan_files")
    work = fresh_work_dir(spark, "loan-text")
    tables = []
    for kind, columns in (("performance", text_files.PERFORMANCE_SCHEMA), ("acquisition", text_files.ACQUISITION_SCHEMA),
                          ("names", text_files.SELLER_NAMES_SCHEMA)):
        schema = text_files.struct_of(columns)
        text_files.lines_by_position(files, kind, schema).write.parquet(f"{work}/{kind}")
        tables.append(spark.read.schema(schema).parquet(f"{work}/{kind}"))
    return build_mortgage_features(*tables, codes=codes)


def mortgage_text_etl(spark: SparkSession, root: str) -> DataFrame:
    """The feature matrix from pipe-delimited performance, acquisition and seller-name files."""
    return text_features(spark, root).matrix


def _text_table_sql(name: str, kind: str, columns: list[tuple[str, str]]) -> str:
    fields = ", ".join(f"TRY_CAST(nullif(f[{i}], '') AS {'VARCHAR' if t == 'string' else t}) AS {c}"
                       for i, (c, t) in enumerate(columns, 1))
    return f"""{name} AS (
  SELECT {fields} FROM (
    SELECT string_split(line, '|') AS f FROM (
      SELECT unnest(string_split(content, chr(10))[2:]) AS line FROM loan_files WHERE kind = '{kind}')
    WHERE line <> ''))"""


MORTGAGE_TEXT_ETL_SQL = (
    "WITH " + _text_table_sql("loan_performance", "performance", text_files.PERFORMANCE_SCHEMA) + ",\n"
    + _text_table_sql("loan_acquisition", "acquisition", text_files.ACQUISITION_SCHEMA) + ",\n"
    + MORTGAGE_FEATURE_MATRIX_SQL.strip().removeprefix("WITH"))
