"""Demand forecast: units each product will sell over the next ``horizon`` days.

The model is a linear regression fitted with Spark ML on a product-by-day
history.  For a cutoff day ``t`` the features only look back from ``t`` (units
over the last 7, 28 and 91 days, and over the same horizon a year earlier) or
at promotions already planned for ``[t, t + horizon)``; the label is the units
actually sold in that horizon.  Training rows are taken at weekly cutoffs, so
the fitted weights learn how much recent, longer-run and seasonal demand and
planned discounts each predict, across all products at once.

Everything is a DataFrame plan: daily sales per product, probe rows at the
cutoffs and range-window sums per product (a product has at most one sales
row per day, so the hottest product costs no more than a product that sells
every day), and the regression is one distributed pass of Spark ML.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlake.functions.dates import as_date
from martlake.operators.promotions import covered_products

FEATURES = ["u7", "u28", "u91", "last_year", "promo_lift"]


def daily_units(sold: DataFrame) -> DataFrame:
    """(product_id, day, units) from sold lines carrying ``order_date`` and ``qty``."""
    return sold.groupBy("product_id", F.col("order_date").alias("day")).agg(
        F.sum("qty").cast("bigint").alias("units")
    )


def promotion_days(promotions: DataFrame) -> DataFrame:
    """(product_id, day, promo_pct): the deepest active discount planned on each product and day."""
    running = promotions.where(F.col("active") & (F.col("start_date") <= F.col("end_date")))
    days = running.select(
        "promo_id", "pct", F.explode(F.sequence("start_date", "end_date")).alias("day")
    )
    return (
        covered_products(running)
        .join(days, "promo_id", "inner")
        .groupBy("product_id", "day")
        .agg((F.max("pct") / F.lit(100.0)).alias("promo_pct"))
    )


def cutoff_features(
    units: DataFrame, promos: DataFrame, first_day: dt.date, last_day: dt.date, cutoffs: list[dt.date],
    horizon: int = 28,
) -> DataFrame:
    """Features and label of every product at each cutoff day.

    A probe row per product and cutoff is put among the product's daily sales
    and planned discounts; sums over day ranges before and after the probe give
    the features.  Only days with sales or discounts and the probes are rows,
    and a product has at most one sales row per day, so a window frame never
    holds more rows than days in its range, however much the product sells.
    ``y`` (units in ``[t, t + horizon)``) is null where that range passes
    ``last_day``; look-back features are null before enough history exists.
    """
    products = units.select("product_id").distinct()
    probes = products.select(
        "product_id", F.explode(F.array(*[F.lit(d) for d in cutoffs])).alias("day"),
        F.lit(0).cast("bigint").alias("units"), F.lit(0.0).alias("promo_pct"), F.lit(True).alias("probe"),
    )
    sales = units.select("product_id", "day", "units", F.lit(0.0).alias("promo_pct"), F.lit(False).alias("probe"))
    offers = promos.select(
        "product_id", "day", F.lit(0).cast("bigint").alias("units"), "promo_pct", F.lit(False).alias("probe")
    ).join(products, "product_id", "left_semi")
    rows = probes.unionByName(sales).unionByName(offers).withColumn("age", F.datediff("day", F.lit(first_day)))
    w = Window.partitionBy("product_id").orderBy("age")

    def span(col: str, lo: int, hi: int):
        return F.coalesce(F.sum(col).over(w.rangeBetween(lo, hi)), F.lit(0))

    def back(n: int):
        return F.when(F.col("age") >= n, span("units", -n, -1))

    complete = F.col("day") <= F.lit(last_day - dt.timedelta(days=horizon - 1))
    return (
        rows.select(
            "product_id", "day", "probe",
            back(7).alias("u7"),
            back(28).alias("u28"),
            back(91).alias("u91"),
            F.when(F.col("age") >= 364, span("units", -364, horizon - 365)).alias("last_year"),
            span("promo_pct", 0, horizon - 1).alias("promo_days"),
            F.when(complete, span("units", 0, horizon - 1)).alias("y"),
        )
        .where(F.col("probe"))
        .drop("probe")
        .withColumn("promo_lift", F.col("u28") / F.lit(28.0) * F.col("promo_days"))
    )


def weekly_cutoffs(first_day: dt.date, until: dt.date) -> list[dt.date]:
    """Training cutoffs: every seventh day from one year after ``first_day`` up to ``until``."""
    start = first_day + dt.timedelta(days=364)
    return [start + dt.timedelta(days=7 * k) for k in range(max(0, (until - start).days // 7 + 1))]


@dataclass
class Backtest:
    """Held-out accuracy of the fitted model and of a naive forecast (the last 28 days, scaled)."""

    model_wape: float
    naive_wape: float
    rows: int


def _assembled(df: DataFrame, invalid: str = "error") -> DataFrame:
    return VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid=invalid).transform(df)


def fit(train: DataFrame) -> LinearRegressionModel:
    """Least-squares weights over the training rows, which are kept for the solver's passes."""
    rows = _assembled(train, "skip").select("features", "y").persist(StorageLevel.MEMORY_AND_DISK)
    model = LinearRegression(featuresCol="features", labelCol="y", solver="normal", regParam=0.0).fit(rows)
    rows.unpersist()
    return model


def _wape(pred: DataFrame, forecast: str) -> tuple[float, int]:
    row = pred.agg(
        F.sum(F.abs(F.col(forecast) - F.col("y"))).alias("err"), F.sum("y").alias("total"), F.count("*").alias("n")
    ).first()
    return (float(row["err"]) / float(row["total"]) if row["total"] else 0.0), int(row["n"])


def _predict(model: LinearRegressionModel, rows: DataFrame) -> DataFrame:
    """Forecasts, with look-backs missing for lack of history counted as no sales."""
    rows = rows.fillna(0, subset=FEATURES)
    return model.transform(_assembled(rows)).withColumn("forecast", F.greatest(F.col("prediction"), F.lit(0.0)))


def backtest(units: DataFrame, promos: DataFrame, first_day, last_day, horizon: int = 28) -> Backtest:
    """Fit on cutoffs whose horizon ends before the last ``horizon`` days, score on that last horizon."""
    first_day, last_day = as_date(first_day), as_date(last_day)
    held_out = last_day - dt.timedelta(days=horizon - 1)
    train = weekly_cutoffs(first_day, held_out - dt.timedelta(days=horizon))
    rows = cutoff_features(units, promos, first_day, last_day, train + [held_out], horizon)
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    model = fit(rows.where((F.col("day") < F.lit(held_out)) & F.col("y").isNotNull()))
    test = rows.where((F.col("day") == F.lit(held_out)) & F.col("last_year").isNotNull())
    scored = _predict(model, test).withColumn("naive", F.col("u28") * F.lit(horizon / 28.0))
    model_wape, n = _wape(scored, "forecast")
    naive_wape, _ = _wape(scored, "naive")
    rows.unpersist()
    return Backtest(model_wape, naive_wape, n)


def forecast_demand(units: DataFrame, promos: DataFrame, first_day, last_day, horizon: int = 28) -> DataFrame:
    """Per product: forecast units over ``[last_day + 1, last_day + horizon]`` from a model fitted on all history."""
    first_day, last_day = as_date(first_day), as_date(last_day)
    start = last_day + dt.timedelta(days=1)
    train = weekly_cutoffs(first_day, last_day - dt.timedelta(days=horizon - 1))
    model = fit(
        cutoff_features(units, promos, first_day, last_day, train, horizon).where(F.col("y").isNotNull())
    )
    target = cutoff_features(units, promos, first_day, last_day, [start], horizon).withColumn(
        "last_year", F.coalesce("last_year", "u28")
    )
    return _predict(model, target).select(
        "product_id",
        F.lit(start).alias("horizon_start"),
        F.lit(last_day + dt.timedelta(days=horizon)).alias("horizon_end"),
        F.round("forecast", 2).alias("forecast_units"),
        F.col("u28").cast("bigint").alias("last_28d_units"),
        F.round(F.col("promo_days"), 2).alias("planned_promo_days"),
    )
