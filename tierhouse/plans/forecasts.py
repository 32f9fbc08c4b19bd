"""Forecasts of what each product will sell, from its earlier sales alone.

A product's sales are reduced to one total per month.  Two estimates come from
them: the product's usual units a month, and its usual units in that month of
the year, both with less weight on older months.  How far the season is to be
trusted is fitted per product: as far as it would have brought the forecast of
the last known year nearer to that year's sales.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.params import PINNED, LoadParams
from tierhouse.plans.model import Model

FORECAST_YEAR = 2025
#: Weight of a month against the month after it, and of a year against the next.
MONTH_WEIGHT, YEAR_WEIGHT = 0.98, 0.9


def _total(months: Column, weight: Column | None = None) -> Column:
    """Units of ``months`` (structs of ``at`` and ``units``), each times ``weight(at)``."""
    return F.aggregate(months, F.lit(0.0), lambda total, m: total + m["units"] * weight(m["at"]))


def _geometric(ratio: float, terms: Column) -> Column:
    """1 + ratio + ratio**2 + ... over ``terms`` terms."""
    return (1 - F.pow(F.lit(ratio), terms)) / (1 - ratio)


def _usual(months: Column, first: Column, start: int) -> Column:
    """Usual units a month before month ``start``; months without sales count."""
    known = F.filter(months, lambda m: m["at"] < start)
    weighted = _total(known, lambda at: F.pow(F.lit(MONTH_WEIGHT), start - 1 - at))
    return F.when(first < start, weighted / _geometric(MONTH_WEIGHT, start - first)).otherwise(0.0)


def _seasonal(months: Column, first: Column, start: int, month: Column, usual: Column) -> Column:
    """Usual units in that month (0 to 11) of a year, before the year that
    begins with month ``start``; ``usual`` if no such month is known."""
    known = F.filter(months, lambda m: (m["at"] < start) & (m["at"] % 12 == month))
    weighted = _total(known, lambda at: F.pow(F.lit(YEAR_WEIGHT), (start + month - at) / 12 - 1))
    years = F.floor((start + month - first) / 12)
    return F.when(years > 0, weighted / _geometric(YEAR_WEIGHT, years)).otherwise(usual)


def _season_trust(months: Column, first: Column, year_start: int) -> Column:
    """From 0 to 1: the share of the season that fits the year before best."""
    start = year_start - 12

    def month(usual: Column, m: Column) -> Column:
        sold = F.aggregate(F.filter(months, lambda s: s["at"] == start + m), F.lit(0.0),
                           lambda total, s: total + s["units"])
        return F.struct((_seasonal(months, first, start, m, usual) - usual).alias("season"),
                        (sold - usual).alias("missed"))

    usual = _usual(months, first, start)
    fit = F.transform(F.sequence(F.lit(0), F.lit(11)), lambda m: month(usual, m))
    product = F.aggregate(fit, F.lit(0.0), lambda total, f: total + f["season"] * f["missed"])
    square = F.aggregate(fit, F.lit(0.0), lambda total, f: total + f["season"] * f["season"])
    return F.when(square > 0, F.least(F.greatest(product / F.nullif(square, F.lit(0.0)), F.lit(0.0)), F.lit(1.0))
                  ).otherwise(0.0)


def demand_by_month(sales: DataFrame, year: int = FORECAST_YEAR) -> DataFrame:
    """``product_number``, ``month``, ``forecast_units`` and the ``units`` really
    sold, for each month of ``year`` and each product ordered before it.

    Lines without a product number or order date don't count, NULL quantities
    are 0, and months whose returns exceed their sales are forecast as 0."""
    start = year * 12
    ordered = F.col("sls_order_dt")
    monthly = (sales.where(ordered.isNotNull() & F.col("sls_prd_key").isNotNull() & (F.year(ordered) <= year))
               .groupBy("sls_prd_key", (F.year(ordered) * 12 + F.month(ordered) - 1).alias("at"))
               .agg(F.coalesce(F.sum(F.col("sls_quantity").cast("long")), F.lit(0).cast("long")).alias("units")))
    # at most one element a month
    products = monthly.groupBy("sls_prd_key").agg(
        F.collect_list(F.struct("at", "units")).alias("months"), F.min("at").alias("first")).where(F.col("first") < start)
    months, first = F.col("months"), F.col("first")
    fitted = products.select("sls_prd_key", "months", "first", _usual(months, first, start).alias("usual"),
                             _season_trust(months, first, start).alias("trust"))
    by_month = fitted.select("*", F.explode(F.sequence(F.lit(0), F.lit(11))).alias("m"))
    season = _seasonal(months, first, start, F.col("m"), F.col("usual"))
    sold = F.filter(months, lambda s: s["at"] == start + F.col("m"))
    return by_month.select(
        F.col("sls_prd_key").alias("product_number"), F.make_date(F.lit(year), F.col("m") + 1, F.lit(1)).alias("month"),
        F.greatest(F.col("usual") + F.col("trust") * (season - F.col("usual")), F.lit(0.0)).alias("forecast_units"),
        F.coalesce(F.get(sold, F.lit(0))["units"], F.lit(0).cast("long")).alias("units"))


def product_demand_forecast(spark: SparkSession, source_dir: str, params: LoadParams = PINNED,
                            year: int = FORECAST_YEAR) -> DataFrame:
    """Units that each product should sell in every month of ``year``, beside
    what it sold."""
    return demand_by_month(Model(spark, source_dir, params).silver("crm_sales_details"), year)
