"""Feature rows as they were known when each week was first reported.

Today's feature table holds later corrections: revised prices, advisories that
arrived late, and the track archive, which is renewed once a year.  A model
trained on it sees more than it will have when it forecasts.  Here every
source row has the time span in which it was the current one, and each price
week takes the rows that were current when it was first reported.
"""

from __future__ import annotations

from bisect import bisect_left

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from galecast.functions.casts import as_date
from galecast.functions.timefmt import week_start
from galecast.operators import clean
from galecast.operators.dedup import keep_first
from galecast.operators.features import ROLLING_ROWS, STORM_FEATURES, next_week_label, price_changes, storm_exposure, zero_fill

_FIRST_KNOWN = "series string, period date, known_at timestamp, price_usd double, price_7d_avg double, price_pct_change double"


def price_versions(raw: DataFrame) -> DataFrame:
    """Each valid price of a series' period with the time ``since`` when it was current; repeats by later polls go."""
    valid = raw.select("series", as_date(F.col("period")).alias("period"), "region", "grade", "price_usd",
                       F.col("ingested_at").alias("since"), "payload_id")
    valid = valid.where(F.col("period").isNotNull() & (F.col("price_usd") > 0) & ~F.isnan("price_usd"))
    polled = keep_first(valid, ["series", "period", "since"], [F.desc("payload_id"), F.desc("price_usd")])
    before = F.lag("price_usd").over(Window.partitionBy("series", "period").orderBy("since"))
    return (polled.withColumn("_before", before)
            .where(F.col("_before").isNull() | (F.col("_before") != F.col("price_usd"))).drop("_before", "payload_id"))


def _first_known(versions: pd.DataFrame) -> pd.DataFrame:
    """Price features of one series' periods, each at the time of its first version."""
    periods, price, rows = [], {}, []
    for since, polled in versions.sort_values(["since", "period"]).groupby("since", sort=True):
        new = [p for p in polled["period"] if p not in price]
        price.update(zip(polled["period"], polled["price_usd"]))
        periods = sorted(periods + new) if new else periods
        for period in new:
            end = bisect_left(periods, period) + 1
            recent = [price[p] for p in periods[max(0, end - ROLLING_ROWS):end]]
            change = (recent[-1] - recent[-2]) / recent[-2] if len(recent) > 1 else None
            rows.append((versions["series"].iloc[0], period, since, recent[-1], sum(recent) / len(recent), change))
    return pd.DataFrame(rows, columns=["series", "period", "known_at", "price_usd", "price_7d_avg", "price_pct_change"])


def storm_versions(raw_advisories: DataFrame, history: DataFrame) -> DataFrame:
    """Storm points with the time span from ``since`` to ``until`` (null: still so) in which each was the current one.

    An advisory replaces older ones of its storm and time, and the archive's
    row as well.  The archive holds a year's points from the next January on.
    """
    live = clean.typed_advisories(raw_advisories)
    live = keep_first(live, ["storm_id", "pub_date", "ingested_at"], [F.desc(c) for c in clean.ADVISORY_ORDER]).select(
        *clean.STORM_POINT_COLUMNS, F.col("ingested_at").alias("since"), F.lit(1).alias("live"))
    renewed = F.make_timestamp(F.year("pub_date") + 1, *[F.lit(x) for x in (1, 1, 0, 0, 0)])
    archive = history.select(*clean.STORM_POINT_COLUMNS, renewed.alias("since"), F.lit(0).alias("live"))
    by_time = Window.partitionBy("storm_id", "pub_date").orderBy("since", "live")
    # the archive's row never replaces an advisory that is there already
    seen = F.max("live").over(by_time.rowsBetween(Window.unboundedPreceding, -1))
    lasting = live.unionByName(archive).withColumn("_seen", seen).where((F.col("live") == 1) | F.col("_seen").isNull() | (F.col("_seen") == 0))
    return (lasting.withColumn("until", F.lead("since").over(by_time)).drop("_seen", "live")
            .where(F.col("until").isNull() | (F.col("since") < F.col("until"))))


def _storms_as_known(wanted: DataFrame, versions: DataFrame, facilities: DataFrame) -> DataFrame:
    """Storm features for each ``week`` and ``known_at`` of ``wanted``.

    Between two changes of a week's points its features stay the same, so they
    are computed once for each change that some price row saw last.
    """
    points = versions.withColumn("week", week_start(F.col("pub_date")))
    changes = points.select("week", F.explode(F.array("since", "until")).alias("at")).where("at IS NOT NULL").distinct()
    times = (changes.withColumn("state", F.col("at"))
             .unionByName(wanted.withColumnRenamed("known_at", "at").withColumn("state", F.lit(None).cast("timestamp"))))
    # changes come before price rows of the same moment
    in_order = Window.partitionBy("week").orderBy("at", F.asc_nulls_last("state")).rowsBetween(Window.unboundedPreceding, 0)
    placed = (times.withColumn("last", F.last("state", ignorenulls=True).over(in_order))
              .where(F.col("state").isNull() & F.col("last").isNotNull()).select("week", F.col("at").alias("known_at"), F.col("last").alias("state")))
    states = placed.select("week", "state").distinct()
    current = points.join(states, "week").where(
        (F.col("since") <= F.col("state")) & (F.col("until").isNull() | (F.col("state") < F.col("until"))))
    return placed.join(storm_exposure(current, facilities, by=("state",)), ["week", "state"]).drop("state")


def point_in_time_features(raw_prices: DataFrame, prices: DataFrame, raw_advisories: DataFrame, history: DataFrame,
                           facilities: DataFrame) -> DataFrame:
    """Every clean price week with the price and features known at ``known_at``, when it was first reported.

    ``next_label``, the target, comes from all data.  One task handles a
    series: its weeks and their revisions, without the polls that repeat them.
    """
    versions = price_versions(raw_prices)
    known = versions.select("series", "period", "since", "price_usd").groupBy("series").applyInPandas(_first_known, _FIRST_KNOWN)
    tags = keep_first(versions, ["series", "period"], [F.asc("since")]).select("series", "period", "region", "grade")
    known = known.join(tags, ["series", "period"]).withColumn("week", week_start(F.col("period")))
    storms = _storms_as_known(known.select("week", "known_at").distinct(), storm_versions(raw_advisories, history), facilities)
    labels = next_week_label(price_changes(prices)).select("series", "period", "next_label")
    return zero_fill(known.join(storms, ["week", "known_at"], "left")).join(labels, ["series", "period"]).select(
        "series", "period", "region", "grade", "known_at", "price_usd", *STORM_FEATURES[:4], "price_7d_avg", "price_pct_change",
        STORM_FEATURES[4], "next_label")
