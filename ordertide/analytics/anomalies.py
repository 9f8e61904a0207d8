"""Score stored windows by their deviation from the baseline for their category and hour.

Magnitudes are compared on a log scale using the median and quantile spread, so that outliers don't
distort the baseline. Scores are robust z-scores and can be read as standard deviations.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordertide.operators.joins import lookup_join
from ordertide.schemas import AVERAGE, KEY, REVENUE, VOLUME
from ordertide.scratch import materialize

_MEASURES = {"revenue": REVENUE, "order_volume": VOLUME, "avg_order_value": AVERAGE}
# In a normal distribution, the outer quantiles are one standard deviation from the median.
_QUANTILES = [0.16, 0.5, 0.84]
_QUANTILE_ACCURACY = 500
# Floor the spread so that a change of about 25% isn't anomalous even when variance is near zero.
_MIN_SPREAD = 0.25


def score_windows(
    metrics: DataFrame, min_windows: int = 30, threshold: float = 4.0
) -> DataFrame:
    """Compute each row's signed score per measure, with the largest magnitude as ``anomaly_score``.

    ``baseline`` names the comparison group: the row's ``category_hour`` if that has at least
    ``min_windows`` rows, falling back to its ``category`` and then to ``all`` rows.
    """
    measures_df = metrics.select(
        *KEY,
        *(F.col(source_col).alias(name) for name, source_col in _MEASURES.items()),
        F.hour("window_start").alias("hour"),
    )
    scored_df = lookup_join(
        measures_df,
        _compute_baselines(measures_df, min_windows),
        ["product_category", "hour"],
    ).select(
        *KEY,
        *_MEASURES,
        F.col("normal.baseline"),
        *(_robust_z_score(name).alias(f"{name}_score") for name in _MEASURES),
    )
    most_anomalous = F.greatest(
        *(
            F.struct(
                F.abs(f"{name}_score").alias("score"), F.lit(name).alias("measure")
            )
            for name in _MEASURES
        )
    )
    return scored_df.withColumns(
        {
            "anomaly_score": most_anomalous.score,
            "main_measure": most_anomalous.measure,
            "is_anomaly": most_anomalous.score >= threshold,
        }
    )


def _log_magnitude(measure: str) -> Column:
    return F.log1p(F.abs(F.col(measure).cast("double")))


def _robust_z_score(measure: str) -> Column:
    """Return a measure's deviation from its baseline median, divided by the spread.

    The spread of a count is floored at its Poisson noise. A negative value is scored by its
    magnitude and the rarity of negative windows, so that ordinary refunds aren't flagged.
    """
    low, median, high = (
        F.col("normal")[measure][index] for index in range(len(_QUANTILES))
    )
    spread = F.greatest((high - low) / 2, F.lit(_MIN_SPREAD))
    if measure == "order_volume":
        spread = F.greatest(spread, F.sqrt(F.expm1(median)) / F.exp(median))
    z_score = (_log_magnitude(measure) - median) / spread
    negative_value_score = -F.sqrt(z_score**2 - 2 * F.log("normal.negative_share"))
    return F.when(F.col(measure) < 0, negative_value_score).otherwise(z_score)


def _compute_baselines(measures_df: DataFrame, min_windows: int) -> DataFrame:
    """Return the ``normal`` baseline per category and hour, at the finest grain with enough rows."""
    rollup_level = (
        F.when(F.col("product_category").isNull(), "all")
        .when(F.col("hour").isNull(), "category")
        .otherwise("category_hour")
    )
    quantiles = (
        F.percentile_approx(_log_magnitude(name), _QUANTILES, _QUANTILE_ACCURACY).alias(
            name
        )
        for name in _MEASURES
    )
    negative_share = (F.count_if(F.col("revenue") < 0) + 1) / (F.count("*") + 2)
    rollup_df = materialize(
        measures_df.rollup("product_category", "hour")
        .agg(
            F.count("*").alias("windows"),
            negative_share.alias("negative_share"),
            *quantiles,
        )
        .withColumn(
            "normal",
            F.struct(rollup_level.alias("baseline"), "negative_share", *_MEASURES),
        )
    )
    eligible_baseline = F.when(F.col("windows") >= min_windows, F.col("normal"))
    category_row_first = Window.partitionBy("product_category").orderBy(
        F.asc_nulls_first("hour")
    )
    global_baseline = (
        rollup_df.filter(F.col("product_category").isNull()).select("normal").scalar()
    )
    return (
        rollup_df.withColumn(
            "of_category", F.first(eligible_baseline).over(category_row_first)
        )
        .filter(F.col("hour").isNotNull())
        .select(
            "product_category",
            "hour",
            F.coalesce(eligible_baseline, "of_category", global_baseline).alias(
                "normal"
            ),
        )
    )
