"""Device classification: softmax boosted trees on device-hour traffic.

Classes are the category ids of the label file.  Device-hours are described by
packets and IP bytes alone, so the rows are counted once by binned features and
class, and the boosting rounds work on those counts.  Every round's trees are
kept in the shared checkpoint folder, keyed by inputs and parameters: a stopped
run resumes, and a fitted model scores any table with the two features.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.flows import hour_bin
from tidewater.ml import boosting
from tidewater.ml.metrics import ranking_auc, split_error_report
from tidewater.operators import cleaning, flows, splits
from tidewater.plans.devices import DEFAULT_SEED, TRAIN_FRACTION, device_labels
from tidewater.rounds import RoundStore, materialized, run_key
from tidewater.session import broadcast_if_small, row_count_at_most
from tidewater.sources.tables import read_table

ALGORITHM_VERSION = "softmax-cells-1"
FEATURES = ["pkts", "ip_bytes"]
# Every class is a tree a round, so there cannot be many.
MAX_CLASSES = 10_000
FOLDS = 5


def class_values(labels: DataFrame, column: str = "category_id") -> list:
    """Sorted distinct non-null class values of the label file."""
    distinct = labels.select(column).where(F.col(column).isNotNull()).distinct()
    if not row_count_at_most(distinct, MAX_CLASSES):
        raise ValueError(f"more than {MAX_CLASSES} classes in {column}")
    return sorted(r[0] for r in distinct.collect())


def labelled_hours(flow_log: DataFrame, labels: DataFrame) -> DataFrame:
    """Traffic per labelled device and hour, from a log typed by its header rules ('-' is missing)."""
    return flows.hourly_device_traffic(flows.keep_labelled(flows.explode_endpoints(
        flows.label_endpoints(flows.type_by_header_rules(flow_log), labels))))


@dataclass
class DeviceModel:
    """A fitted classifier and the device-hours it was made for, with their side of the split."""

    trees: boosting.BoostedTrees
    classes: list
    hours: DataFrame

    def best_class(self, scores: Column) -> Column:
        """The class of the highest score, the first one on ties."""
        return F.element_at(F.array(*[F.lit(c) for c in self.classes]),
                            F.array_position(scores, F.array_max(scores)).cast("int"))

    def predict(self, df: DataFrame, fold: Column | None = None) -> DataFrame:
        """``df``, any table with the features, with ``scores`` (one a class) and ``prediction``."""
        return self.trees.score(df, "scores", fold).withColumn("prediction", self.best_class(F.col("scores")))

    def curve(self) -> DataFrame:
        """``(round, split, error)``: the error rate after each round."""
        rounds = self.trees.score_rounds(self.hours, "rounds").select(
            "is_train", "category_id", F.posexplode("rounds").alias("n", "scores"))
        wrong = F.coalesce(self.best_class(F.col("scores")) != F.col("category_id"), F.lit(True)).cast("double")
        side = F.when(F.col("is_train"), F.lit("train")).otherwise(F.lit("test"))
        return rounds.groupBy((F.col("n") + 1).alias("round"), side.alias("split")).agg(F.avg(wrong).alias("error"))


def fit_classes(hours: DataFrame, classes: list, train: Column, seed: int, rounds: int, learning_rate: float,
                max_depth: int, fold: Column | None = None, folds: int = 1,
                store: RoundStore | None = None) -> boosting.BoostedTrees:
    """Softmax trees on the device-hours for which ``train`` holds."""
    index = F.array_position(F.array(*[F.lit(c) for c in classes]), F.col("category_id")) - 1
    data = hours.withColumn("class", F.when(train & (index >= 0), index))
    settings = boosting.Settings("softmax", len(classes), rounds, max_depth, learning_rate, seed=seed, folds=folds)
    return boosting.fit(data, FEATURES, "class", F.concat_ws(":", "mac", "hour_time_bin"), settings, fold,
                        fold_cells=True, store=store)


def classify_devices(flow_log: DataFrame, labels: DataFrame, seed: int = DEFAULT_SEED,
                     rounds: int = 20, learning_rate: float = 0.1, max_depth: int = 8,
                     store: RoundStore | None = None) -> DeviceModel:
    """Flow log and label file to a boosted device classifier (or resume one).

    Endpoint rows of labelled devices are summed per device-hour, split 70/30 by
    a seeded hash of (mac, hour) and boosted.
    """
    spark = flow_log.sparkSession
    # A round does not depend on how many follow, so the round count stays out of
    # the key: a longer run continues a shorter or stopped one.
    params = {"seed": seed, "lr": learning_rate, "depth": max_depth,
              "fraction": TRAIN_FRACTION, "features": FEATURES}
    store = store or RoundStore(spark, "device-softmax",
                                run_key(spark, ALGORITHM_VERSION, params, flow_log, labels))
    train = splits.is_train(seed, TRAIN_FRACTION, F.col("mac"), F.col("hour_time_bin"))
    hours = materialized(labelled_hours(flow_log, labels).withColumn("is_train", train), "device-hours")
    classes = class_values(labels)
    trees = fit_classes(hours, classes, F.col("is_train"), seed, rounds, learning_rate, max_depth, store=store)
    return DeviceModel(trees, classes, hours)


def train_device_model(spark: SparkSession, root: str, seed: int = DEFAULT_SEED,
                       rounds: int = 20, learning_rate: float = 0.1,
                       max_depth: int = 8) -> DeviceModel:
    """The device classifier over the ``conn_log`` and ``device_labels`` tables."""
    return classify_devices(read_table(spark, root, "conn_log"), device_labels(spark, root),
                            seed, rounds, learning_rate, max_depth)


def device_softmax_boosting(spark: SparkSession, root: str, seed: int = DEFAULT_SEED,
                            rounds: int = 20) -> DataFrame:
    """Predicted category of every held-out device-hour."""
    model = train_device_model(spark, root, seed=seed, rounds=rounds)
    return model.predict(model.hours.where("not is_train")).select(
        "mac", "hour_time_bin", "category_id", F.col("prediction").cast("long"))


def device_boosting_curve(spark: SparkSession, root: str, seed: int = DEFAULT_SEED,
                          rounds: int = 20) -> DataFrame:
    """Train and test error rate after each boosting round."""
    return train_device_model(spark, root, seed=seed, rounds=rounds).curve()


def device_hour_classifier(spark: SparkSession, root: str, seed: int = DEFAULT_SEED,
                           rounds: int = 20) -> DataFrame:
    """Split sizes, class count and held-out error rate of the device model."""
    model = train_device_model(spark, root, seed=seed, rounds=rounds)
    report = split_error_report(model.predict(model.hours), label="category_id")
    return report.select("train_rows", "test_rows",
                         F.lit(len(model.classes)).cast("int").alias("num_class"), "error_rate")


# ---------------------------------------------------------------- new devices

def unlabelled_hours(flow_log: DataFrame, labels: DataFrame) -> DataFrame:
    """Packets and IP bytes per hour of every endpoint MAC that the label file does not list."""
    ends = F.inline(F.array(*[
        F.struct(F.col(f"{side}_l2_addr").alias("mac"), "ts", F.col(f"{side}_pkts").alias("pkts"),
                 F.col(f"{side}_ip_bytes").alias("ip_bytes")) for side in ("orig", "resp")]))
    known = broadcast_if_small(labels.select("mac").distinct())
    return (flows.type_by_header_rules(flow_log).select(ends).where("mac is not null")
            .groupBy("mac", hour_bin(F.col("ts")).alias("hour_time_bin"))
            .agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in FEATURES])
            .join(known, "mac", "left_anti"))


def unlabelled_device_categories(spark: SparkSession, root: str, seed: int = DEFAULT_SEED,
                                 rounds: int = 20) -> DataFrame:
    """The likely category of every device without a label: the one predicted for most of its hours.

    The model learns from all labelled device-hours.  ``share`` is the part of
    the device's hours that voted for its category; ties go to the smallest id.
    """
    log, labels = read_table(spark, root, "conn_log"), device_labels(spark, root)
    hours, classes = labelled_hours(log, labels), class_values(labels)
    trees = fit_classes(hours, classes, F.lit(True), seed, rounds, 0.1, 8)
    votes = DeviceModel(trees, classes, hours).predict(unlabelled_hours(log, labels)).groupBy(
        "mac", "prediction").agg(F.count(F.lit(1)).alias("votes"))
    best = F.max_by(F.col("prediction"), F.struct("votes", -F.col("prediction")))
    return votes.groupBy("mac").agg(
        F.sum("votes").alias("device_hours"), best.cast("long").alias("category_id"),
        (F.max("votes") / F.sum("votes")).alias("share"))


def device_folds(hours: DataFrame, seed: int, folds: int = FOLDS) -> DataFrame:
    """``(mac, fold)``: devices in seeded order, dealt round within each category."""
    devices = hours.groupBy("mac").agg(F.min("category_id").cast("string").alias("column_name"))
    order = F.concat_ws(":", F.md5(F.concat_ws(":", F.lit(str(seed)), "mac")), "mac")
    dealt = cleaning.dense_codes(devices.select("column_name", order.alias("value")))
    return dealt.select(F.expr("substring(value, 34)").alias("mac"), (F.col("code") % folds).alias("fold"))


def device_category_report(spark: SparkSession, root: str, seed: int = DEFAULT_SEED,
                           rounds: int = 20) -> DataFrame:
    """Precision, recall and AUC per category on devices that the scoring model never saw.

    Whole devices are dealt into folds, and one model per fold learns from the
    others; all models grow side by side.
    """
    log, labels = read_table(spark, root, "conn_log"), device_labels(spark, root)
    hours = materialized(labelled_hours(log, labels), "device-hours")
    hours = materialized(hours.join(device_folds(hours, seed), "mac"), "dealt-device-hours")
    classes = class_values(labels)
    trees = fit_classes(hours, classes, F.lit(True), seed, rounds, 0.1, 8, F.col("fold"), FOLDS)
    scored = DeviceModel(trees, classes, hours).predict(hours, F.col("fold")).select(
        F.col("category_id").alias("actual"), "prediction", F.posexplode("scores").alias("n", "score"))
    each = materialized(scored.withColumn(
        "category_id", F.element_at(F.array(*[F.lit(c) for c in classes]), F.col("n") + 1)), "class-scores")
    of_class, hit = F.col("actual") == F.col("category_id"), F.col("prediction") == F.col("category_id")
    counts = each.groupBy("category_id").agg(
        F.count_if(of_class).alias("device_hours"), F.count_if(hit).alias("predicted"),
        F.count_if(of_class & hit).alias("hits"))
    auc = ranking_auc(each, "score", of_class, ["category_id"])
    listed = spark.createDataFrame([(c,) for c in classes], "category_id long")
    zero = {c: F.coalesce(F.col(c), F.lit(0)).alias(c) for c in ("device_hours", "predicted", "hits")}
    return listed.join(counts, "category_id", "left").join(auc, "category_id", "left").select(
        "category_id", *zero.values(), F.try_divide("hits", "predicted").alias("precision"),
        F.try_divide("hits", "device_hours").alias("recall"), "auc")
