"""How far the inputs of the live model have moved from those it was trained on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from galecast.operators.features import FEATURE_COLUMNS
from galecast.operators.ml import complete_cases
from galecast.operators.ordered import with_running_sum
from galecast.operators.serving import dedup_signal_log


def _number(document: Column, name: str) -> Column:
    """The JSON number under ``name``; null for anything else, quoted numbers included."""
    found = F.variant_get(document, f"$.{name}", "variant")
    kind = F.schema_of_variant(found)
    is_number = kind.isin("BIGINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")
    return F.when(is_number, F.try_variant_get(found, "$", "double"))


def _long(rows: DataFrame, value, *keep: str) -> DataFrame:
    """One row per feature and known value."""
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), value(c).alias("value")) for c in FEATURE_COLUMNS])
    return rows.select(*keep, F.inline(pairs)).where(F.col("value").isNotNull())


def signal_input_drift(log: DataFrame, gold: DataFrame) -> DataFrame:
    """Per feature and month, the logged values beside those of the training rows.

    ``drift`` is the largest gap between the two cumulative distributions (the
    Kolmogorov-Smirnov distance).  It lies at a live value or right below one,
    so the training distribution is looked up at live values only and never
    copied for each month.  Replayed log rows count once; a feature that is
    missing, null or no number in a log row counts for nothing there.
    """
    logged = dedup_signal_log(log).select(F.trunc("created_at", "month").alias("month"), F.try_parse_json("features").alias("bag"))
    live = (_long(logged, lambda c: _number(F.col("bag"), c), "month")
            .groupBy("feature", "month", "value").agg(F.count(F.lit(1)).alias("n")))
    live = with_running_sum(live, ["feature", "month"], "value", "n", "up_to")
    trained = (_long(complete_cases(gold), lambda c: F.col(c).cast("double"))
               .groupBy("feature", "value").agg(F.count(F.lit(1)).alias("t")))
    # live values join the training ones with no count of their own
    known = (trained.unionByName(live.select("feature", "value", F.lit(0).cast("long").alias("t")))
             .groupBy("feature", "value").agg(F.sum("t").alias("t")))
    known = with_running_sum(known, ["feature"], "value", "t", "t_up_to")
    sizes = live.groupBy("feature", "month").agg(F.sum("n").alias("n_live"))
    # one row per feature
    spans = trained.groupBy("feature").agg(
        F.sum("t").alias("n_train"), F.min("value").alias("lowest"), F.max("value").alias("highest"),
        (F.sum(F.col("value") * F.col("t")) / F.sum("t")).alias("train_mean"))
    placed = live.join(known, ["feature", "value"]).join(sizes, ["feature", "month"]).join(F.broadcast(spans), "feature", "left")
    gap = lambda a, b: F.abs(a / F.col("n_live") - b / F.col("n_train"))
    at, below = gap(F.col("up_to"), F.col("t_up_to")), gap(F.col("up_to") - F.col("n"), F.col("t_up_to") - F.col("t"))
    outside = (F.col("value") < F.col("lowest")) | (F.col("value") > F.col("highest"))
    return placed.groupBy("feature", "month").agg(
        F.sum("n").alias("n_live"), (F.sum(F.col("value") * F.col("n")) / F.sum("n")).alias("live_mean"),
        F.first("train_mean").alias("train_mean"),
        (F.sum(F.when(outside, F.col("n")).when(~outside, 0)) / F.sum("n")).alias("outside_share"),
        F.max(F.greatest(at, below)).alias("drift"))
