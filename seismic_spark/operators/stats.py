"""Depth-magnitude statistics: least-squares trend and Pearson correlation.

Both are single global aggregates (``regr_*`` functions, partial per task), so
they read the table once and shuffle one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _pairs(df: DataFrame, y: str, x: str) -> DataFrame:
    return df.filter(F.col(y).isNotNull() & F.col(x).isNotNull())


def depth_magnitude_trend(df: DataFrame, y: str = "mag", x: str = "depth") -> DataFrame:
    """OLS line ``mag = intercept + slope * depth`` at the depth extremes."""
    agg = _pairs(df, y, x).agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_sxy(y, x).alias("sxy"),
        F.regr_sxx(y, x).alias("sxx"),
        F.regr_avgx(y, x).alias("avgx"),
        F.regr_avgy(y, x).alias("avgy"),
        F.min(x).alias("depth_min"),
        F.max(x).alias("depth_max"),
    )
    ok = (F.col("n") >= 2) & (F.col("sxx") > 0)
    slope = F.when(ok, F.col("sxy") / F.col("sxx"))
    out = agg.select(
        "n",
        slope.alias("slope"),
        F.when(ok, F.col("avgy") - slope * F.col("avgx")).alias("intercept"),
        "depth_min",
        "depth_max",
    )
    return out.select(
        "n",
        "slope",
        "intercept",
        "depth_min",
        "depth_max",
        (F.col("intercept") + F.col("slope") * F.col("depth_min")).alias("mag_at_min"),
        (F.col("intercept") + F.col("slope") * F.col("depth_max")).alias("mag_at_max"),
    )


def depth_magnitude_correlation(
    df: DataFrame, y: str = "mag", x: str = "depth", alpha: float = 0.05
) -> DataFrame:
    """Pearson r with its two-sided p-value and a verdict at ``alpha``.

    The p-value is the regularised incomplete beta ``I(1 - r²; (n-2)/2, 1/2)``,
    evaluated on the JVM with the commons-math3 library that Spark ships.
    ``corr`` would raise on a constant column under ANSI mode; these
    expressions return null instead.
    """
    agg = _pairs(df, y, x).agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_sxy(y, x).alias("sxy"),
        F.regr_sxx(y, x).alias("sxx"),
        F.regr_syy(y, x).alias("syy"),
    )
    ok = (F.col("n") >= 2) & (F.col("sxx") > 0) & (F.col("syy") > 0)
    raw_r = F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy"))
    r = F.when(ok, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), raw_r)))
    with_r = agg.select("n", r.alias("r"))
    beta = F.expr(
        "try_reflect('org.apache.commons.math3.special.Beta', 'regularizedBeta', "
        "CAST(1.0D - r * r AS DOUBLE), CAST((n - 2) / 2.0D AS DOUBLE), CAST(0.5D AS DOUBLE))"
    ).cast("double")
    p = F.when(F.col("r").isNotNull() & (F.col("n") >= 3), beta)
    return with_r.withColumn("p_value", p).withColumn(
        "significant", F.when(F.col("p_value").isNotNull(), F.col("p_value") < F.lit(alpha))
    )
