"""Build dense daily snapshots from sparse deltas, in a single pass for any number of days."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shutterhouse.operators.calendar import DaySpan


def explode_deltas(*deltas: tuple[Column, Mapping[str, Column | int]]) -> Column:
    """Generate one row per (day, amounts) delta, defaulting omitted measures to 0."""
    measures = list(dict.fromkeys(name for _, amounts in deltas for name in amounts))

    def build_delta(day: Column, amounts: Mapping[str, Column | int]) -> Column:
        values = (
            F.lit(amounts.get(name, 0)).cast("bigint").alias(name) for name in measures
        )
        return F.struct(day.alias("day"), *values)

    return F.inline(F.array(*(build_delta(day, amounts) for day, amounts in deltas)))


def build_periodic_snapshot(
    entities: DataFrame,
    deltas: DataFrame,
    key: str,
    date_range: DaySpan,
    *,
    daily: Sequence[str] = (),
    running: Sequence[str] = (),
) -> DataFrame:
    """Return one row per entity and `full_date` in `date_range`, with measures defaulting to 0.

    `deltas` holds the entity's `key`, a `day` and an amount per measure. A `daily` measure sums
    that day's deltas; a `running` measure is cumulative and includes deltas before the range.
    Deltas with a null day, a day after the range or an unknown entity are ignored.

    Deltas are pre-aggregated by entity and day, so even a hot key has at most one row per day.
    Running totals are computed on those sparse rows and then forward-filled, so the dense result
    is never shuffled.
    """
    start = F.lit(date_range.first)
    end = F.lit(date_range.last)
    day = F.col("day")
    daily_deltas = (
        deltas.filter(day <= end)
        .select(
            key,
            F.greatest(day, start).alias("day"),
            *(
                F.when(day >= start, F.col(name)).otherwise(0).alias(name)
                for name in daily
            ),
            *running,
        )
        .groupBy(key, "day")
        .agg(*(F.sum(name).alias(name) for name in (*daily, *running)))
    )
    entity_window = Window.partitionBy(key).orderBy("day")
    cumulative_window = entity_window.rowsBetween(Window.unboundedPreceding, 0)
    snapshot_entities = entities if date_range else entities.limit(0)
    intervals = snapshot_entities.join(daily_deltas, key, "left").select(
        *entities.columns,
        "day",
        *daily,
        *(F.sum(name).over(cumulative_window).alias(name) for name in running),
        F.when(F.lag("day").over(entity_window).isNull(), start)
        .otherwise(day)
        .alias("_from"),
        F.coalesce(F.date_sub(F.lead("day").over(entity_window), 1), end).alias(
            "_through"
        ),
    )
    day_numbers = F.sequence(F.unix_date("_from"), F.unix_date("_through"))
    full_date = F.date_from_unix_date("_day_number")
    return intervals.withColumn("_day_number", F.explode(day_numbers)).select(
        *entities.columns,
        full_date.alias("full_date"),
        *(
            F.when(full_date == day, F.col(name)).otherwise(0).alias(name)
            for name in daily
        ),
        *(
            F.when(full_date >= day, F.col(name)).otherwise(0).alias(name)
            for name in running
        ),
    )


def compute_running_totals(
    entities: DataFrame,
    deltas: DataFrame,
    key: str,
    dates: Sequence[date],
    running: Sequence[str],
) -> DataFrame:
    """Compute the running measures of `build_periodic_snapshot` for the given dates only.

    The dates are mapped to consecutive days to avoid generating the days in between. Each delta
    is assigned to the earliest requested date on or after its own day.
    """
    dates = sorted(set(dates))
    epoch = date(1970, 1, 1)
    date_array = F.lit(dates).cast("array<date>")
    date_index = F.size(
        F.filter(date_array, lambda snapshot_date: snapshot_date < F.col("day"))
    )
    indexed = deltas.dropna(subset=["day"]).withColumn(
        "day", F.date_from_unix_date(date_index)
    )
    index_range = DaySpan(epoch, epoch + timedelta(days=len(dates) - 1))
    totals = build_periodic_snapshot(
        entities, indexed, key, index_range, running=running
    )
    return totals.withColumn("full_date", date_array[F.unix_date("full_date")])


def build_daily_series(
    deltas: DataFrame,
    date_range: DaySpan,
    *,
    daily: Sequence[str] = (),
    running: Sequence[str] = (),
) -> DataFrame:
    """Aggregate all deltas into a global snapshot with one row per `full_date` in `date_range`."""
    dummy_entity = deltas.sparkSession.range(0, 1, numPartitions=1).toDF("_all")
    # The join key is 0 for every dated delta. A literal 0 would be folded into a nested-loop join.
    keyed = deltas.withColumn("_all", F.col("day").isNull().cast("bigint"))
    series = build_periodic_snapshot(
        dummy_entity, keyed, "_all", date_range, daily=daily, running=running
    )
    return series.drop("_all")
