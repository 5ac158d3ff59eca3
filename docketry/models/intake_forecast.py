"""Forecast daily filing volume for staff planning."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    greatest,
    lit,
    sequence,
    try_divide,
    unix_date,
    weekday,
    when,
)

from docketry import domain
from docketry.functions.columns import create_literal_df, or_default
from docketry.functions.times import utc_date


def forecast_daily_intake(
    cases: DataFrame, first_day: date, days: int, history_from: date
) -> DataFrame:
    """Return daily ``forecast`` and ``actual`` filings per known case type for ``days`` days.

    Each type has a level per weekday and a linear trend with one relative growth rate shared by
    all weekdays. Both are fitted on ``history_from`` (inclusive) to ``first_day`` (exclusive).
    """
    last_day = first_day + timedelta(days=days - 1)
    case_types = create_literal_df(
        cases.sparkSession,
        ({"case_type": name} for name in domain.CASE_TYPES),
        "case_type string",
    )
    date_spine = case_types.withColumn(
        "day", explode(sequence(lit(history_from), lit(last_day)))
    )
    filings = cases.select(
        "case_type", utc_date("created_at").alias("day"), "id"
    ).filter(
        col("case_type").isin(*domain.CASE_TYPES)
        & col("day").between(history_from, last_day)
    )
    daily_counts = (
        filings.unionByName(date_spine, allowMissingColumns=True)
        .groupBy("day", "case_type")
        .agg(count("id").alias("actual"))
    )

    is_history = col("day") < lit(first_day)
    historical_count = when(is_history, col("actual"))
    epoch_day = unix_date("day")
    type_window = Window.partitionBy("case_type")
    weekday_window = Window.partitionBy("case_type", weekday("day"))
    centred = daily_counts.withColumns(
        {
            "level": avg(historical_count).over(weekday_window),
            "offset": epoch_day - avg(when(is_history, epoch_day)).over(weekday_window),
        }
    )
    level, offset = col("level"), col("offset")
    growth_rate = try_divide(
        F.sum(offset * (historical_count - level)).over(type_window),
        F.sum(when(is_history, level * offset * offset)).over(type_window),
    )
    forecast = greatest(level * (1 + or_default(growth_rate, 0.0) * offset), lit(0.0))
    return (
        centred.withColumn("forecast", forecast)
        .filter(~is_history)
        .select("day", "case_type", "actual", "forecast")
    )
