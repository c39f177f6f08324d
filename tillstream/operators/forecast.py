"""Weekly demand forecast per product code for stock planning.

Units sold per product and ISO week (Monday start) come from completed
silver lines. A product's history runs from its first sale to the last week in
the data; weeks without sales count as zero, so a slow seller is not
overestimated. The forecast for each of the next ``horizon`` weeks is a level
plus a damped trend:

* level: exponentially weighted mean of all weeks of the history
  (weight ``(1 - alpha) ** age``, normalised),
* trend: mean weekly change over the history, damped by ``phi ** h``,

floored at zero. Weeks without sales add nothing to the sums, so only weeks
with sales are aggregated and the weights of all weeks have a closed form.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.schemas import STATUS_COMPLETED


def weekly_units(silver: DataFrame) -> DataFrame:
    """Units per product and week start, for weeks with sales."""
    lines = silver.where(
        (F.col("transaction_status") == STATUS_COMPLETED)
        & F.col("product_id").isNotNull()
        & F.col("transaction_date").isNotNull()
        & F.col("quantity").isNotNull()
    )
    return lines.groupBy("product_id", F.date_trunc("week", "transaction_date").cast("date").alias("week")).agg(
        F.sum("quantity").cast("long").alias("units")
    )


def weekly_demand_forecast(silver: DataFrame, horizon: int = 4, alpha: float = 0.3, phi: float = 0.8) -> DataFrame:
    """Forecast units for each product code and each of the next ``horizon`` weeks."""
    weekly = weekly_units(silver).checkpoint(eager=True)
    last_week = F.lit(weekly.agg(F.max("week")).scalar())
    age = F.datediff(last_week, "week") / 7
    weeks = F.datediff(last_week, F.min("week")) / 7 + 1
    newest = F.coalesce(F.sum(F.when(F.col("week") == last_week, F.col("units"))), F.lit(0))
    summary = weekly.groupBy("product_id").agg(
        last_week.alias("last_week"),
        weeks.alias("history_weeks"),
        (F.sum(F.pow(F.lit(1 - alpha), age) * F.col("units")) * alpha / (1 - F.pow(F.lit(1 - alpha), weeks))).alias("level"),
        F.when(weeks > 1, (newest - F.min_by("units", "week")) / (weeks - 1)).otherwise(0.0).alias("trend"),
        newest.alias("last_week_units"),
    )
    steps = summary.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon"))
    damped = F.aggregate(
        F.sequence(F.lit(1), F.col("horizon")), F.lit(0.0), lambda acc, h: acc + F.pow(F.lit(phi), h)
    )
    forecast = F.greatest(F.col("level") + F.col("trend") * damped, F.lit(0.0))
    return steps.select(
        "product_id",
        F.date_add("last_week", F.col("horizon") * 7).alias("week_start"),
        F.col("horizon").cast("int"),
        F.round(forecast, 2).alias("forecast_units"),
        F.col("history_weeks").cast("int"),
        F.col("last_week_units").cast("long"),
    )
