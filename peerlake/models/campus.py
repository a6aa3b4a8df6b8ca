"""Campus attendance segmentation and traffic forecasting."""

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerlake.functions.events import IS_ENTRY, IS_EXIT
from peerlake.functions.sql import exprs
from peerlake.models.learning import Evaluated
from peerlake.runtime.scratch import materialize
from peerlake.sources.tables import Tables

Centre = tuple[float, float]

_CONVERGENCE_TOLERANCE_S = 1.0

# A week's level is the centred rolling median of traffic, with this many weeks on either side.
_LEVEL_WINDOW_RADIUS = 2


def attendance_segments(tables: Tables, num_segments: int = 3) -> DataFrame:
    """Cluster peers by mean arrival and departure time, numbering segments from early to late.

    Uses k-means initialised from evenly spaced quantiles, so results are deterministic and outliers
    do not seed a cluster. Iterates until convergence, collecting only the centres to the driver.
    """
    mean_times = materialize(
        tables.time_tracking.groupBy("peer", "visit_date")
        .agg(
            *exprs(
                f"min(if({IS_ENTRY}, time_s, NULL)) AS arrival",
                f"max(if({IS_EXIT}, time_s, NULL)) AS departure",
            )
        )
        .where("departure > arrival")
        .groupBy("peer")
        .agg(
            *exprs(
                "avg(arrival) AS mean_arrival_s", "avg(departure) AS mean_departure_s"
            )
        )
    )
    feature_cols = ("mean_arrival_s", "mean_departure_s")
    probabilities = ", ".join(
        str((i + 0.5) / num_segments) for i in range(num_segments)
    )
    quantiles = (
        f"approx_percentile({col}, array({probabilities}))" for col in feature_cols
    )
    arrivals, departures = mean_times.selectExpr(*quantiles).first()
    if arrivals is None:
        return mean_times.selectExpr("*", "0 AS segment")

    centres = list(zip(arrivals, departures))
    while True:
        means = (
            mean_times.groupBy(F.expr(_nearest_centre_sql(centres)))
            .avg(*feature_cols)
            .collect()
        )
        new_centres = {
            segment: (arrival, departure) for segment, arrival, departure in means
        }
        if all(
            math.dist(centres[i], centre) <= _CONVERGENCE_TOLERANCE_S
            for i, centre in new_centres.items()
        ):
            break
        centres = [new_centres.get(i, centre) for i, centre in enumerate(centres)]
    sorted_centres = [centres[i] for i in sorted(new_centres, key=new_centres.get)]
    return mean_times.selectExpr(
        "*", f"{_nearest_centre_sql(sorted_centres)} AS segment"
    )


def _nearest_centre_sql(centres: Sequence[Centre]) -> str:
    distance_structs = ", ".join(
        f"struct(hypot(mean_arrival_s - {arrival}D, mean_departure_s - {departure}D), {i} AS n)"
        for i, (arrival, departure) in enumerate(centres)
    )
    return f"array_min(array({distance_structs})).n"


def forecast_campus_entries(
    tables: Tables, start: date, days: int = 14, half_life_weeks: float = 5
) -> Evaluated:
    """Forecast hourly entries for ``days`` days from ``start``, alongside the actual counts.

    Each forecast is the recency-weighted median for that weekday and hour over all earlier weeks,
    each scaled to the current traffic level. The median is robust to outlier days but adapts to a
    change that lasts longer than ``half_life_weeks``.
    """
    first_day = F.lit(start)
    # ``day`` is the offset from ``start``, so train only on negative values to avoid leakage.
    hourly_entries = materialize(
        tables.time_tracking.where(IS_ENTRY)
        .where(F.col("visit_date") < F.date_add(first_day, days))
        .groupBy(F.datediff("visit_date", first_day), F.expr("int(time_s div 3600)"))
        .count()
        .toDF("day", "hour_of_day", "entries")
    )
    weight = f"greatest(ceil(1e9 * pow(2, week / {half_life_weeks}D)), 1)"
    weekly_profile = (
        _build_hourly_history(hourly_entries.where("day < 0"))
        .groupBy("weekday", "hour_of_day")
        .agg(
            *exprs(
                f"percentile(entries * scale, 0.5, {weight}) AS forecast",
                "sum(if(week = -1, entries, 0)) AS last_week",
            )
        )
    )
    forecasts = (
        hourly_entries.sparkSession.range(0, days * 24, numPartitions=1)
        .selectExpr("int(id div 24) AS day", "int(id % 24) AS hour_of_day")
        .selectExpr("*", "day % 7 AS weekday")
        .join(weekly_profile, ["weekday", "hour_of_day"], "left")
        .join(hourly_entries, ["day", "hour_of_day"], "left")
        .fillna(0)
    )
    errors = forecasts.selectExpr(
        "avg(abs(forecast - entries)) AS mean_error",
        "avg(abs(last_week - entries)) AS mean_error_of_last_week",
    )
    predictions = forecasts.withColumn(
        "visit_date", F.date_add(first_day, "day")
    ).selectExpr("visit_date", "hour_of_day", "entries AS actual_entries", "forecast")
    return Evaluated(predictions, errors.first().asDict())


def _build_hourly_history(history: DataFrame) -> DataFrame:
    """Zero-fill hourly ``entries`` from the first week and add a ``scale`` to the current level."""
    first_week = history.selectExpr("floor(min(day) / 7)").first()[0] or 0
    hourly_entries = (
        history.sparkSession.range(7 * first_week, 0)
        .selectExpr("int(id) AS day", "explode(sequence(0, 23)) AS hour_of_day")
        .join(history, ["day", "hour_of_day"], "left")
        .fillna(0)
        .selectExpr(
            "floor(day / 7) AS week",
            "pmod(day, 7) AS weekday",
            "hour_of_day",
            "entries",
        )
    )
    window_weeks = f"explode(sequence(week - {_LEVEL_WINDOW_RADIUS}, week + {_LEVEL_WINDOW_RADIUS})) AS week"
    levels = (
        hourly_entries.groupBy("week")
        .agg(F.expr("sum(entries) AS entries"))
        .selectExpr(window_weeks, "entries")
        .groupBy("week")
        .agg(F.expr("median(entries) AS level"))
    )
    current_level = levels.where("week = -1").select("level").scalar()
    scale_factors = levels.select(
        "week",
        F.coalesce(F.try_divide(current_level, "level"), F.lit(1)).alias("scale"),
    )
    return hourly_entries.join(materialize(scale_factors), "week")
