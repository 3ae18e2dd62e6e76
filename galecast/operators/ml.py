"""Price-spike classifier: training, scoring, metrics and walk-forward backtest.

The learner is MLlib's gradient-boosted trees; features are assembled by
``VectorAssembler`` and metrics are plain aggregates, so the feature table is
never collected to the Spark driver, which only loops over backtest folds.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from galecast.operators.features import FEATURE_COLUMNS
from galecast.operators.ordered import fixed, with_global_position

DEFAULT_SEED = 42
TEST_PERCENT = 20
MIN_TRAIN_ROWS = 10
# Boosted-tree settings of the production model and of each backtest fold.
TRAIN_PARAMS = dict(maxIter=200, maxDepth=5, stepSize=0.05, subsamplingRate=0.8, featureSubsetStrategy="0.8")
BACKTEST_PARAMS = dict(maxIter=100, maxDepth=4, stepSize=0.1)
# A tree takes a job for each of its levels, and a job's cost is mostly its number of tasks until each has this many rows.
ROWS_PER_TASK = 50_000


def complete_cases(gold: DataFrame) -> DataFrame:
    """Rows with no null or NaN feature or label."""
    cond = F.col("label").isNotNull()
    for c in FEATURE_COLUMNS:
        cond = cond & F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double"))
    return gold.where(cond)


def feature_array(cols: list[str] = FEATURE_COLUMNS) -> Column:
    return F.array(*[F.col(c).cast("double") for c in cols])


def holdout_flag(seed: int = DEFAULT_SEED, test_percent: int = TEST_PERCENT, keys=("series", "period")) -> Column:
    """Test membership from a hash of the key and the seed only, so it does
    not depend on partitioning, row order or other rows."""
    h = F.xxhash64(F.lit(seed), *[F.col(k) for k in keys])
    return F.pmod(h, F.lit(100)) < test_percent


def _assembler() -> VectorAssembler:
    return VectorAssembler(inputCols=FEATURE_COLUMNS, outputCol="features", handleInvalid="error")


def _as_double_features(df: DataFrame) -> DataFrame:
    return df.withColumns({c: F.col(c).cast("double") for c in FEATURE_COLUMNS})


def fit_classifier(train: DataFrame, params: dict | None = None, seed: int = DEFAULT_SEED) -> PipelineModel:
    """Fit assembler + boosted trees on rows with the seven features and label.

    ``train`` is read twice, so it had better be persisted.
    """
    train = train.coalesce(train.count() // ROWS_PER_TASK + 1)
    gbt = GBTClassifier(labelCol="label", featuresCol="features", seed=seed, **(params or TRAIN_PARAMS))
    return Pipeline(stages=[_assembler(), gbt]).fit(_as_double_features(train))


def fit_classifiers(trains: list[DataFrame], params: dict | None = None, seed: int = DEFAULT_SEED) -> list[PipelineModel]:
    """A model for each of ``trains``, fitted at the same time: short jobs of one fit leave most cores idle."""
    if not trains:
        return []
    fit = inheritable_thread_target(trains[0].sparkSession)(lambda train: fit_classifier(train, params, seed))
    with ThreadPoolExecutor(len(trains)) as pool:
        return list(pool.map(fit, trains))


def score(model: PipelineModel, rows: DataFrame, out: str = "probability") -> DataFrame:
    """Adds ``out``: the model's probability of label 1."""
    scored = model.transform(_as_double_features(rows))
    keep = [c for c in rows.columns]
    return scored.select(*keep, vector_to_array(F.col("probability")).getItem(1).alias(out))


def roc_auc(scored: DataFrame, score_col: str, label_col: str = "label", group: list[str] | None = None,
            num_partitions: int | None = None) -> DataFrame:
    """Exact ROC AUC per group by the mid-rank formula (ties count one half).

    Rows are first reduced to label counts per distinct (group, score).  The
    count of negatives below each score is a running sum in score order;
    instead of one window task per group, the reduced table is
    range-partitioned on (group, score), summed within each partition, and
    offset by the totals of the earlier partitions of the same group, so one
    huge group spreads over many tasks.  Returns the group columns, n_pos,
    n_neg and auc (null when a class is absent).
    """
    group = group or []
    spark = scored.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    counts = scored.groupBy(*group, F.col(score_col).alias("_s")).agg(
        F.count_if(F.col(label_col) == 1).alias("_p"), F.count_if(F.col(label_col) == 0).alias("_n"))
    order = [F.asc_nulls_first(g) for g in group] + [F.asc("_s")]
    # Read twice below (running sums and partition totals): fixed so both see
    # the same range bounds.
    ranged = fixed(counts.repartitionByRange(n, *order).withColumn("_pid", F.spark_partition_id()))
    within = Window.partitionBy("_pid", *group).orderBy("_s").rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_nb_local", F.coalesce(F.sum("_n").over(within), F.lit(0)))
    part_tot = ranged.groupBy("_pid", *group).agg(F.sum("_n").alias("_pn"))
    earlier = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = part_tot.select(F.col("_pid").alias("_opid"), *[F.col(g).alias(f"_o_{g}") for g in group],
                              F.coalesce(F.sum("_pn").over(earlier), F.lit(0)).alias("_off"))
    # Null-safe keys: a null group is a group of its own.
    cond = F.col("_pid") == F.col("_opid")
    for g in group:
        cond = cond & F.col(g).eqNullSafe(F.col(f"_o_{g}"))
    below = local.join(offsets, cond, "left").withColumn("_nb", F.col("_nb_local") + F.col("_off"))
    agg = below.groupBy(*group).agg(
        F.sum("_p").alias("n_pos"), F.sum("_n").alias("n_neg"),
        F.sum(F.col("_p") * (F.col("_nb") + F.col("_n") / 2.0)).alias("_wins"))
    auc = F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0), F.col("_wins") / (F.col("n_pos") * F.col("n_neg")))
    return agg.select(*group, F.col("n_pos").cast("bigint"), F.col("n_neg").cast("bigint"), auc.alias("auc"))


def threshold_metrics(scored: DataFrame, score_col: str, threshold: float, label_col: str = "label",
                      group: list[str] | None = None) -> DataFrame:
    """tp, fp, fn, precision, recall and F1 of the positive class at
    ``score >= threshold``; each ratio is 0 when its denominator is 0."""
    group = group or []
    pred = F.col(score_col) >= threshold
    pos = F.col(label_col) == 1
    agg = scored.groupBy(*group).agg(F.count_if(pred & pos).alias("tp"), F.count_if(pred & ~pos).alias("fp"),
                                     F.count_if(~pred & pos).alias("fn"))

    def ratio(a, b):
        return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))

    precision = ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    recall = ratio(F.col("tp"), F.col("tp") + F.col("fn"))
    return agg.select(*group, "tp", "fp", "fn", precision.alias("precision"), recall.alias("recall")).withColumn(
        "f1", ratio(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")))


def walk_forward_folds(rows: DataFrame, k: int = 5, order: list[Column] | None = None) -> DataFrame:
    """Expanding-window folds over rows numbered in ``order``.

    With ``f = n div (k + 1)``, fold i trains on [0, f(i+1)) and tests on
    [f(i+1), f(i+2)); leftovers are unused.  Folds whose test slice is empty
    or holds one label value are left out.  Returns the input columns with
    ``fold`` and ``role``.
    """
    order = order or [F.asc_nulls_first(c) for c in ("week", "region", "grade", "series", "period")]
    numbered = with_global_position(rows, order)
    n = rows.agg(F.count(F.lit(1))).scalar()
    f = F.floor(n / (k + 1))
    assigned = numbered.select("*", F.explode(F.sequence(F.lit(0), F.lit(k - 1))).alias("fold"))
    role = (F.when(F.col("_pos") < f * (F.col("fold") + 1), F.lit("train"))
            .when(F.col("_pos") < f * (F.col("fold") + 2), F.lit("test")))
    assigned = assigned.withColumn("role", role).where(F.col("role").isNotNull())
    usable = (assigned.where(F.col("role") == "test").groupBy("fold")
              .agg(F.count_distinct("label").alias("_labels")).where(F.col("_labels") >= 2).select("fold"))
    return assigned.join(F.broadcast(usable), "fold", "left_semi").drop("_pos").withColumn("fold", F.col("fold").cast("int"))
