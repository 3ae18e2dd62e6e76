"""Best-track text files: one bronze row per track line, with its storm.

A file is a sequence of storms: a header line (id, name, count) followed by
track lines.  Which storm a line belongs to depends on line order, so the
header is carried forward in ``line_no`` order within each file.  To keep one
huge file from landing in a single task, lines are cut into fixed blocks of
``line_no``: the fill runs within each block, and each block takes the last
header of the blocks before it from a small per-block summary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from galecast.functions.casts import strip_ws
from galecast.functions.timefmt import pad_time_field

# Basin prefixes of storm ids that mark a header line.
HEADER_PREFIXES = ("AL", "EP", "CP")
# Wind values that mean "missing".
MISSING_WIND = ("-999",)
DEFAULT_BLOCK_LINES = 100_000


# Fields of a track line kept for the bronze table: date, time, status, lat, lon, wind.
_KEPT = {"f0": 0, "f1": 1, "f3": 3, "f4": 4, "f5": 5, "f6": 6}


def split_fields(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Adds the trimmed comma fields a parse needs (``f0`` .. ``f6``), the
    field count, ``is_header`` and ``is_track``; drops the line text so the
    shuffle that restores line order moves only these few columns."""
    parts = F.split(F.coalesce(F.col(line_col), F.lit("")), ",", -1)
    fields = {name: strip_ws(F.get(parts, i)) for name, i in _KEPT.items()}
    n = F.size(parts)
    prefix_ok = F.substring(fields["f0"], 1, 2).isin(*HEADER_PREFIXES)
    header = (n >= 3) & prefix_ok
    return lines.select("file_name", "line_no", header.alias("is_header"), (~header & (n >= 7)).alias("is_track"),
                        *[c.alias(name) for name, c in fields.items()])


def fill_headers(lines: DataFrame, block_lines: int = DEFAULT_BLOCK_LINES) -> DataFrame:
    """Attach the storm of the last header at or before each line of a file.

    Input needs ``file_name``, ``line_no``, ``is_header``, ``f0`` and ``f1``.
    Adds ``storm_id`` and ``storm_name`` (blank name -> ``UNNAMED``), null
    before a file's first header.  The result does not depend on input splits.
    """
    name = F.col("f1")
    header = F.when(F.col("is_header"), F.struct(
        F.col("f0").alias("storm_id"),
        F.when(name == "", F.lit("UNNAMED")).otherwise(name).alias("storm_name")))
    blocked = lines.withColumns({"_blk": F.floor(F.col("line_no") / F.lit(block_lines)), "_hdr": header})
    in_block = Window.partitionBy("file_name", "_blk").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    filled = blocked.withColumn("_own", F.last("_hdr", ignorenulls=True).over(in_block))
    # One row per (file, block): its last header.  Carry the last header of
    # earlier blocks forward; this table has one row per block, not per line.
    per_block = (blocked.groupBy("file_name", "_blk")
                 .agg(F.max_by("_hdr", F.when(F.col("is_header"), F.col("line_no"))).alias("_blk_last")))
    before = Window.partitionBy("file_name").orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_block.select("file_name", "_blk", F.last("_blk_last", ignorenulls=True).over(before).alias("_prev"))
    joined = filled.join(carried, ["file_name", "_blk"], "left")
    storm = F.coalesce(F.col("_own"), F.col("_prev"))
    return (joined.withColumns({"storm_id": storm.getField("storm_id"), "storm_name": storm.getField("storm_name")})
            .drop("_blk", "_hdr", "_own", "_prev"))


def track_candidates(track_lines: DataFrame, block_lines: int = DEFAULT_BLOCK_LINES) -> DataFrame:
    """Track lines after a header (missing winds not yet removed)."""
    filled = fill_headers(split_fields(track_lines), block_lines)
    return filled.where(F.col("is_track") & F.col("storm_id").isNotNull())


def track_rows(track_lines: DataFrame, as_of, block_lines: int = DEFAULT_BLOCK_LINES,
               missing_wind: tuple[str, ...] = MISSING_WIND) -> DataFrame:
    """Bronze history rows: file_name, line_no, storm_id, storm_name, status,
    pub_date (``date HHMM``), lat, lon, wind_speed_kt (text) and ingested_at."""
    cand = track_candidates(track_lines, block_lines)
    return cand.where(~F.col("f6").isin(*missing_wind)).select(
        "file_name", F.col("line_no").cast("bigint").alias("line_no"), "storm_id", "storm_name",
        F.col("f3").alias("status"),
        F.concat(F.col("f0"), F.lit(" "), pad_time_field(F.col("f1"))).alias("pub_date"),
        F.col("f4").alias("lat"), F.col("f5").alias("lon"), F.col("f6").alias("wind_speed_kt"),
        F.lit(as_of).cast("timestamp").alias("ingested_at"))


def missing_wind_lines(track_lines: DataFrame, block_lines: int = DEFAULT_BLOCK_LINES,
                       missing_wind: tuple[str, ...] = MISSING_WIND) -> DataFrame:
    """Track lines dropped because the wind is a missing-value sentinel."""
    cand = track_candidates(track_lines, block_lines)
    return cand.where(F.col("f6").isin(*missing_wind)).select(
        F.lit("track").alias("source"),
        F.concat_ws(":", F.col("file_name"), F.col("line_no").cast("string")).alias("ref"),
        F.lit("missing_wind").alias("reason"))


def header_assignment(track_lines: DataFrame, block_lines: int = DEFAULT_BLOCK_LINES) -> DataFrame:
    """Every line with ``is_header`` and the storm it belongs to."""
    filled = fill_headers(split_fields(track_lines), block_lines)
    return filled.select("file_name", "line_no", "is_header", "storm_id", "storm_name")
