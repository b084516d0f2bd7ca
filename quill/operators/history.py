"""Every version that a review has had, from the dump and all deliveries.

The stored table holds one row for each state in which a review arrived, with the
place it arrived at.  Merging a delivery adds its states, puts each review's
states in order and marks those that differ from the one before.  A state that is
there already isn't added again.  So deliveries can be merged in any order, late
or twice, with the same result, and nothing older is needed than the stored table.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..schemas import RAW_REVIEW_FIELDS
from .feed import arrival

KEY = ["reviewerID", "asin"]


def dump_states(records: DataFrame) -> DataFrame:
    """The dump's rows as states; they come before all deliveries, in dump order."""
    return _states(records.withColumn("arrived", arrival(0, F.lit(None), F.col("src_file"), F.col("src_line"))))


def feed_states(records: DataFrame) -> DataFrame:
    """Good feed records as states, in the order of arrival."""
    return _states(records.withColumn("arrived", arrival(1, F.col("file_time"), F.col("file_name"), F.col("line_no"))))


def _states(rows: DataFrame) -> DataFrame:
    named = rows.where(F.col("reviewerID").isNotNull() & F.col("asin").isNotNull())
    return named.select(*RAW_REVIEW_FIELDS, "arrived")


def latest(states: DataFrame) -> DataFrame:
    """The last state of each review."""
    others = [c for c in states.columns if c not in KEY]
    last = F.max_by(F.struct(*others), "arrived").alias("_last")
    return states.groupBy(*KEY).agg(last).select(*KEY, "_last.*")


def merge(stored: DataFrame | None, states: DataFrame) -> DataFrame:
    """The stored states with new ones merged in, and whether each ``begins`` a version.

    A review has few states, so those of one review stand together in a window.
    """
    both = states if stored is None else stored.drop("begins").unionByName(states)
    in_order = Window.partitionBy(*KEY).orderBy("arrived")
    fields = F.struct(*RAW_REVIEW_FIELDS)
    before = both.withColumn("_again", F.lag("arrived").over(in_order).eqNullSafe(F.col("arrived")))
    before = before.withColumn("_first", F.row_number().over(in_order) == 1)
    before = before.withColumn("begins", F.col("_first") | ~F.lag(fields).over(in_order).eqNullSafe(fields))
    return before.where(~F.col("_again")).drop("_again", "_first")


def versions(stored: DataFrame) -> DataFrame:
    """One row per version, with its number and the time in which it was valid."""
    in_order = Window.partitionBy(*KEY).orderBy("arrived")
    began = F.col("arrived.t")
    numbered = stored.where("begins").select(
        *RAW_REVIEW_FIELDS,
        F.row_number().over(in_order).alias("version"),
        began.alias("valid_from"),
        F.lead(began).over(in_order).alias("valid_to"),
        F.lead("arrived").over(in_order).isNull().alias("is_current"),
    )
    others = [c for c in RAW_REVIEW_FIELDS if c not in KEY]
    return numbered.select(*KEY, "version", *others, "valid_from", "valid_to", "is_current")


def as_of(found: DataFrame, time: datetime) -> DataFrame:
    """The reviews as they were at a time: of each review the last version that had begun."""
    begun = found.where(F.col("valid_from").isNull() | (F.col("valid_from") <= F.lit(time)))
    latest = begun.groupBy(*KEY).agg(F.max("version").alias("version"))
    return begun.join(latest, [*KEY, "version"], "left_semi").select(*RAW_REVIEW_FIELDS)
