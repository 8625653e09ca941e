"""Profiles of bar tables: missing values, summary statistics, quantiles, conflicts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barline.operators.current import PREFERENCE
from barline.operators.ranks import numbered


def null_counts(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Missing values per column (NULL, or NaN in floating columns), one row per column.

    A single aggregate pass computes all counts; the result is unpivoted to
    ``(column_name, nulls)``.  With ``by`` every group has its own rows, which start
    with its keys.
    """
    aggs = []
    fields = [f for f in df.schema.fields if f.name not in by]
    for f in fields:
        c = F.col(f"`{f.name}`")
        missing = c.isNull()
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            missing = missing | F.isnan(c)
        aggs.append(F.count_if(missing).alias(f.name))
    wide = df.groupBy(*by).agg(*aggs)
    stack = ", ".join(f"'{f.name}', `{f.name}`" for f in fields)
    return wide.selectExpr(*[f"`{c}`" for c in by], f"stack({len(fields)}, {stack}) as (column_name, nulls)")


def to_long(df: DataFrame, cols: Sequence[str], keys: Sequence[str],
            field_col: str = "field", value_col: str = "value") -> DataFrame:
    """Unpivot value columns into ``(keys, field, value)`` rows, values as double."""
    return df.select(*keys, *[F.col(c).cast("double").alias(c) for c in cols]).unpivot(
        list(keys), list(cols), field_col, value_col)


QUARTILES = [0.25, 0.5, 0.75]


def _quartiles_of_all(values: DataFrame) -> DataFrame:
    """One row with the interpolated quartiles of the column ``v``."""
    placed = numbered(values, ["v"])
    last = placed.count() - 1
    at = [q * max(last, 0) for q in QUARTILES]
    near = sorted({int(x) + k for x in at for k in (0, 1)})
    found = placed.where(F.col("place").isin(near)).agg(*[F.max(F.when(F.col("place") == i, F.col("v"))).alias(f"_{i}") for i in near])
    return found.select(F.array(*[
        F.col(f"_{int(x)}") + (x - int(x)) * (F.coalesce(f"_{int(x) + 1}", f"_{int(x)}") - F.col(f"_{int(x)}")) for x in at]).alias("_q"))


def _quartiles_of_sorted(values: Column) -> Column:
    """The interpolated quartiles of a sorted array; null if it is empty."""
    last = F.size(values) - 1

    def at(p: float) -> Column:
        place = last * F.lit(p)
        low, high = F.floor(place).cast("int"), F.ceil(place).cast("int")
        below, above = F.get(values, low), F.get(values, high)
        return F.when(below == above, below).otherwise((high - place) * below + (place - low) * above)
    return F.when(last >= 0, F.array(*map(at, QUARTILES)))


def describe(long: DataFrame, by: Sequence[str], value_col: str = "value") -> DataFrame:
    """Row count, missing count, count, mean, sample deviation, min, quartiles and max.

    Quartiles interpolate linearly between sorted values at position
    ``p (count - 1)``, the pandas convention.  Input is long form, one value
    per row; every group holds one series' field, bounded by its dates.  Without
    ``by`` the whole table is described, its quartiles found by numbering the sorted
    values, so that no task holds them all.
    """
    v = F.col(value_col)
    stats = [
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(v.isNull()).alias("nulls"),
        F.count(v).alias("count"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("stddev"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
    ]
    if by:
        # A list takes 8 bytes a value when spilled or shuffled; percentile() keeps a count with each and takes several times that.
        described = (long.groupBy(*by).agg(*stats, F.collect_list(v).alias("_values")).withColumn("_values", F.sort_array("_values"))
                     .withColumn("_q", _quartiles_of_sorted(F.col("_values"))))
    else:
        whole = long.agg(*stats)
        described = whole.crossJoin(_quartiles_of_all(long.select(v.alias("v")).where("v is not null")))  # one row each
    return described.select(*by, "n_rows", "nulls", "count", "mean", "stddev", "min",
             F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
             F.col("_q")[2].alias("q3"), "max")


def approx_quartiles(df: DataFrame, value_col: str, by: Sequence[str] = ("series_id",),
                     accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles per group within a ``1/accuracy`` rank error.

    The sketch has fixed memory per group, so a series of any length (or a
    very hot one) profiles in bounded memory.  ``count`` is exact.
    """
    v = F.col(value_col)
    q = F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy)
    return df.where(v.isNotNull()).groupBy(*by).agg(F.count(v).alias("count"), q.alias("_q")) \
        .select(*by, "count", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                F.col("_q")[2].alias("q3"))


def approx_distinct_per(df: DataFrame, group: str, item: str, rsd: float = 0.01,
                        alias: str = "series") -> DataFrame:
    """Approximate number of distinct ``item`` per ``group`` (HyperLogLog++)."""
    return df.groupBy(group).agg(F.approx_count_distinct(item, rsd).alias(alias))


def preview(df: DataFrame, order: Sequence[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows in a total order: a top-k, not an arbitrary limit."""
    return df.orderBy(*order).limit(n)


def conflicts(bars: DataFrame) -> DataFrame:
    """Series-days delivered with more than one distinct set of values.

    ``bars`` are valid landed rows with NaN already read as NULL.  For each
    ``(series_id, trade_date)``: distinct value tuples (NULL equal to NULL),
    distinct deliveries, the spread of the closes and the close that the
    current-bar rule keeps.  Distinct tuples are counted first with hash
    aggregates (repeats collapse on the map side); only the keys that do
    conflict go through the whole-row aggregate.
    """
    key = ["series_id", "trade_date"]
    values = ["open", "high", "low", "close", "volume"]
    versions = bars.select(*key, *values).distinct().groupBy(*key) \
        .agg(F.count(F.lit(1)).alias("versions")).where(F.col("versions") >= 2)
    detail = bars.join(versions.select(*key), key, "left_semi").groupBy(*key).agg(
        F.count_distinct("load_id").alias("deliveries"),
        F.min("close").alias("min_close"),
        F.max("close").alias("max_close"),
        F.max(F.struct(*PREFERENCE)).alias("_w"),
    )
    return versions.join(detail, key).select(
        *key, "versions", "deliveries", "min_close", "max_close",
        F.col("_w.close").alias("winning_close"))


# Trading days per year, for annualising daily volatility.
TRADING_DAYS = 252


def return_profile(bars: DataFrame, key: str = "series_id", date_col: str = "trade_date",
                   price: str = "close") -> DataFrame:
    """Per series: daily log returns, their volatility and the deepest drawdown.

    A return links each positive close with the series' previous positive
    close; the drawdown of a day is its close over the highest close so far,
    minus one.  Windows run per series (bounded by its dates), then one
    aggregate per series.
    """
    w = Window.partitionBy(key).orderBy(date_col)
    p = F.when(F.col(price) > 0, F.col(price))
    rows = bars.select(key, date_col, p.alias("_p")).withColumns({
        "_prev": F.last("_p", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1)),
        "_peak": F.max("_p").over(w.rowsBetween(Window.unboundedPreceding, 0)),
    })
    ret = F.when(F.col("_p").isNotNull() & F.col("_prev").isNotNull(), F.log(F.col("_p") / F.col("_prev")))
    dd = F.col("_p") / F.col("_peak") - F.lit(1.0)
    return rows.groupBy(key).agg(
        F.count(ret).alias("n_returns"),
        F.avg(ret).alias("mean_return"),
        F.stddev_samp(ret).alias("volatility"),
        (F.stddev_samp(ret) * F.lit(TRADING_DAYS ** 0.5)).alias("annual_volatility"),
        F.min(dd).alias("max_drawdown"),
        F.min(F.when(F.col("_p").isNotNull(), F.col(date_col))).alias("first_date"),
        F.max(F.when(F.col("_p").isNotNull(), F.col(date_col))).alias("last_date"),
    ).where(F.col("first_date").isNotNull())
