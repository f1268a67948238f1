"""Monthly profit forecast per product category from the silver fact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def monthly_profit(fact: DataFrame) -> DataFrame:
    """Total profit per product category and order month (first day), dated lines only."""
    return (
        fact.where(F.col("order_date").isNotNull())
        .groupBy("product_category", F.trunc("order_date", "month").alias("month"))
        .agg(F.sum("profit").cast("double").alias("profit"))
    )


def monthly_profit_forecast(fact: DataFrame, horizon: int = 3) -> DataFrame:
    """Forecast the ``horizon`` months after the last order month, per category.

    Model: a least-squares linear trend over the month index plus the mean residual of the
    same calendar month (a seasonal term). Both are plain aggregates, so the fit is one pass
    over the monthly totals whatever the number of categories; the forecast rows are
    generated per category with ``sequence``, never by joining categories to months.
    """
    monthly = monthly_profit(fact)
    x = F.months_between(F.col("month"), F.lit("1970-01-01").cast("date")).cast("double")
    m = monthly.withColumn("x", x)
    fit = m.groupBy("product_category").agg(
        F.count(F.lit(1)).cast("double").alias("n"),
        F.sum("x").alias("sx"),
        F.sum("profit").alias("sy"),
        F.sum(F.col("x") * F.col("x")).alias("sxx"),
        F.sum(F.col("x") * F.col("profit")).alias("sxy"),
        F.max("month").alias("last_seen"),
    )
    denom = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when(denom != 0, (F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")) / denom).otherwise(F.lit(0.0))
    fit = fit.withColumn("slope", slope).withColumn("intercept", (F.col("sy") - F.col("slope") * F.col("sx")) / F.col("n"))
    resid = m.join(fit.select("product_category", "slope", "intercept"), "product_category").select(
        "product_category",
        F.month("month").alias("moy"),
        (F.col("profit") - (F.col("intercept") + F.col("slope") * F.col("x"))).alias("r"),
    )
    season = resid.groupBy("product_category", "moy").agg(F.avg("r").alias("seasonal"))
    last_month = monthly.agg(F.max("month")).first()[0]
    ahead = fit.select(
        "product_category",
        "slope",
        "intercept",
        F.col("n").cast("int").alias("history_months"),
        F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"),
    ).withColumn("month", F.add_months(F.lit(last_month).cast("date"), F.col("step")))
    ahead = ahead.withColumn("moy", F.month("month")).withColumn(
        "x", F.months_between(F.col("month"), F.lit("1970-01-01").cast("date")).cast("double")
    )
    out = ahead.join(season, ["product_category", "moy"], "left")
    return out.select(
        "product_category",
        "month",
        (F.col("intercept") + F.col("slope") * F.col("x") + F.coalesce(F.col("seasonal"), F.lit(0.0))).alias("forecast_profit"),
        "history_months",
    )
