"""What followed an event: prices after signals and after storms.

Events and prices meet by day.  Each price row of a series is the next one for
the days since the row before it, and the current one until the row after it.
Those days are written out once per series, so the number of rows is bounded
by the calendar, and any number of events finds its price row by an equi-join
on series and day instead of a search through the series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from galecast.functions.timefmt import week_start
from galecast.operators.features import SPIKE_THRESHOLD, price_changes, spike_label
from galecast.operators.serving import BUY, WAIT, dedup_signal_log

#: Days after a signal or a storm within which its price row must lie.
WEEK_DAYS = 7
RESPONSE_WEEKS = 8


def days_before(rows: DataFrame, within: int | None = None) -> DataFrame:
    """Each row of a series with every ``day`` whose next period it is.

    A day's next period comes after it, by ``within`` days at most.  Days
    before a series begins count for its first row only with ``within``.
    """
    previous = F.lag("period").over(Window.partitionBy("series").orderBy("period"))
    earliest = F.coalesce(previous, F.col("period")) if within is None else F.greatest(previous, F.date_sub("period", within))
    return (rows.withColumn("_from", earliest).where(F.col("_from") < F.col("period"))
            .withColumn("day", F.explode(F.sequence("_from", F.date_sub("period", 1)))).drop("_from"))


def days_since(rows: DataFrame, within: int) -> DataFrame:
    """Each row of a series with every ``day`` whose newest period it is, for less than ``within`` days."""
    following = F.lead("period").over(Window.partitionBy("series").orderBy("period"))
    last = F.least(F.date_sub(following, 1), F.date_add("period", within - 1))
    return rows.withColumn("_to", last).withColumn("day", F.explode(F.sequence("period", "_to"))).drop("_to")


def _for_each_series(events: DataFrame, prices: DataFrame) -> DataFrame:
    """Each event with each series of the short price catalogue and the period in which it ``begins``."""
    catalogue = prices.groupBy("series").agg(F.min("period").alias("begins")).agg(F.collect_list(F.struct("series", "begins")).alias("s"))
    return events.withColumn("_all", catalogue.scalar()).select("*", F.inline("_all")).drop("_all")


def signal_outcome(log: DataFrame, prices: DataFrame, threshold: float = SPIKE_THRESHOLD) -> DataFrame:
    """Each logged BUY or WAIT with the price change that followed within a week, per series.

    Replayed log rows count once.  ``outcome_period``, ``next_change``,
    ``spiked`` and ``correct`` are null where no price followed in time, and
    all but the first of them on a series' first price.
    """
    signals = dedup_signal_log(log).where(F.col("signal").isin(BUY, WAIT)).select("signal_id", "created_at", "signal", "probability")
    followed = days_before(price_changes(prices).select("series", "period", "price_pct_change"), WEEK_DAYS)
    judged = (_for_each_series(signals, prices).withColumn("day", F.to_date("created_at"))
              .join(followed, ["series", "day"], "left")
              .withColumn("spiked", F.col("price_pct_change") > threshold))
    return judged.select("signal_id", "series", "created_at", "signal", "probability", F.col("period").alias("outcome_period"),
                         F.col("price_pct_change").alias("next_change"), "spiked", (F.col("spiked") == (F.col("signal") == BUY)).alias("correct"))


def first_contacts(pairs: DataFrame) -> DataFrame:
    """When each storm first came within reach of a facility, from its (point, facility) pairs."""
    return pairs.groupBy("storm_id").agg(F.min("pub_date").alias("first_contact"))


def spike_lead_time(contacts: DataFrame, prices: DataFrame, threshold: float = SPIKE_THRESHOLD) -> DataFrame:
    """Whole weeks from each storm's first contact to the next price spike of each series that had begun by then.

    ``spike_period`` and ``lead_weeks`` are null when no spike has followed.
    """
    labelled = price_changes(prices).withColumn("label", spike_label(threshold=threshold))
    # a series' first row is no spike; it marks where the days before the first spike begin
    is_first = F.row_number().over(Window.partitionBy("series").orderBy("period")) == 1
    marks = labelled.withColumn("_first", is_first).where("_first OR label = 1").select("series", "period", "label")
    spikes = days_before(marks).where("label = 1").select("series", "day", F.col("period").alias("spike_period"))
    begun = (_for_each_series(contacts, prices).withColumn("day", F.to_date("first_contact"))
             .where(F.col("begins") <= F.col("day")))
    weeks = F.date_diff(week_start(F.col("spike_period")), week_start(F.col("first_contact"))) / 7
    return begun.join(spikes, ["series", "day"], "left").select(
        "storm_id", "series", "first_contact", "spike_period", weeks.cast("int").alias("lead_weeks"))


def storm_price_response(contacts: DataFrame, prices: DataFrame, weeks: int = RESPONSE_WEEKS) -> DataFrame:
    """Mean price change 1 to ``weeks`` weeks after storms reach facilities, beside the usual change over as many weeks.

    A storm starts from the newest price of its contact day or the six days
    before.  Storms are counted per price row first, so however many share
    one, it is compared with its later prices once.
    """
    rows = prices.select("series", "period", "price_usd")
    per_day = contacts.groupBy(F.to_date("first_contact").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    struck = days_since(rows, WEEK_DAYS).join(per_day, "day").groupBy("series", "period").agg(F.sum("n").alias("n"))
    later = rows.select("series", F.col("period").alias("later_period"), F.col("price_usd").alias("later_price"))
    moves = (rows.join(struck, ["series", "period"], "left")
             .withColumn("weeks_after", F.explode(F.sequence(F.lit(1), F.lit(weeks))))
             .withColumn("later_period", F.date_add("period", F.col("weeks_after") * 7)).join(later, ["series", "later_period"])
             .withColumn("change", (F.col("later_price") - F.col("price_usd")) / F.col("price_usd")))
    return (moves.groupBy("series", "weeks_after")
            .agg(F.sum("n").alias("n_storms"), (F.sum(F.col("change") * F.col("n")) / F.sum("n")).alias("mean_change"),
                 F.avg("change").alias("usual_change"))
            .where("n_storms > 0"))


def purchase_savings(log: DataFrame, prices: DataFrame) -> DataFrame:
    """What buying a week's fuel early on BUY would have saved, per series, against buying every week and against foresight.

    The newest signal of the price's day or the six days before is in force;
    weeks without one, or without a price exactly a week later, don't count.
    """
    signals = dedup_signal_log(log).where(F.col("signal").isin(BUY, WAIT))
    per_day = signals.groupBy(F.to_date("created_at").alias("day")).agg(
        F.max(F.struct("created_at", "signal_id", "signal")).alias("s"))
    in_force = (per_day.withColumn("period", F.explode(F.sequence("day", F.date_add("day", WEEK_DAYS - 1))))
                .groupBy("period").agg(F.max("s").getField("signal").alias("signal")))
    later = prices.select("series", F.date_sub("period", 7).alias("period"), F.col("price_usd").alias("next_price"))
    weeks = (prices.select("series", "period", "price_usd").join(later, ["series", "period"]).join(in_force, "period")
             .withColumns({"gain": F.col("next_price") - F.col("price_usd"), "early": F.col("signal") == BUY}))
    total = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("gain"))), F.lit(0.0))
    return (weeks.groupBy("series")
            .agg(F.count(F.lit(1)).alias("n_weeks"), F.count_if("early").alias("n_early"), F.sum("next_price").alias("weekly_cost"),
                 total(F.col("early")).alias("saved"), total(F.col("gain") > 0).alias("best_saved"))
            .withColumn("saved_share", F.col("saved") / F.col("weekly_cost")))
