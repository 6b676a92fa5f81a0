"""Predict engine overheating five minutes ahead."""

from datetime import datetime

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    exp,
    greatest,
    lit,
    when,
)

from fleetlake.functions.sensors import (
    OVERHEAT_CELSIUS,
    first_last_in_minute,
    plausible,
)
from fleetlake.functions.times import MINUTE, time_bucket
from fleetlake.models.linear import fit_logistic, linear_score
from fleetlake.models.registry import Parameters
from fleetlake.operators.running import with_minute_window_columns

HORIZON_MINUTES = 5
WARM_CELSIUS = 90.0

FEATURES = (
    "last_temp",
    "above_warm",
    "change_in_minute",
    "rise_in_minute",
    "change_from_previous",
    "change_from_recent",
    "earlier_peak",
    "speed",
    "recent_speed",
    "recent_minutes",
)

_RECENT_MINUTES = 5
_HISTORY_MINUTES = 15


def overheat_examples(readings: DataFrame) -> DataFrame:
    """Build ``FEATURES`` and the ``overheated`` label for each minute not already overheating.

    Features use only the vehicle's readings up to the end of the minute. Minutes with no
    temperature reading in the next five minutes cannot be labelled and are dropped.
    """
    temp = col("temp")
    last_temp = col("last_temp")
    temp_delta = last_temp - col("first_temp")

    def build_window_columns(window: WindowSpec) -> dict[str, Column]:
        recent_window = window.rangeBetween(-_RECENT_MINUTES, 0)
        prev_temp = F.max(temp).over(window.rangeBetween(-1, -1))
        future_peak = F.max("peak").over(window.rangeBetween(1, HORIZON_MINUTES))
        return {
            "above_warm": greatest(last_temp - WARM_CELSIUS, lit(0.0)),
            "change_in_minute": temp_delta,
            "rise_in_minute": greatest(temp_delta, lit(0.0)),
            "change_from_previous": coalesce(temp - prev_temp, lit(0.0)),
            "change_from_recent": temp - avg(temp).over(recent_window),
            "earlier_peak": F.max("peak").over(
                window.rangeBetween(-_HISTORY_MINUTES, 0)
            ),
            "recent_speed": avg("speed").over(recent_window),
            "recent_minutes": count("*").over(recent_window),
            "overheated": future_peak > OVERHEAT_CELSIUS,
        }

    avg_speed = avg(when(plausible("speed_kph"), col("speed_kph")))
    first, last = first_last_in_minute("engine_temp")
    minute_stats = (
        readings.filter(plausible("engine_temp"))
        .groupBy("vehicle_id", time_bucket(MINUTE, "time").alias("bucket"))
        .agg(
            avg("engine_temp").alias("temp"),
            F.max("engine_temp").alias("peak"),
            first.alias("first_temp"),
            last.alias("last_temp"),
            coalesce(avg_speed, lit(0.0)).alias("speed"),
        )
    )
    return (
        with_minute_window_columns(
            minute_stats, build_window_columns, _HISTORY_MINUTES, HORIZON_MINUTES
        )
        .filter((col("peak") <= OVERHEAT_CELSIUS) & col("overheated").isNotNull())
        .select("vehicle_id", "bucket", "overheated", *FEATURES)
    )


def fit_overheat(examples: DataFrame, train_before: datetime) -> Parameters:
    """Fit the model on examples whose label window ends by ``train_before``."""
    is_label_known = col("bucket") <= lit(train_before - (HORIZON_MINUTES + 1) * MINUTE)
    return fit_logistic(examples.filter(is_label_known), FEATURES, "overheated")


def overheat_risk(examples: DataFrame, model: Parameters) -> DataFrame:
    """Return each example's label and its predicted probability of overheating as ``risk``."""
    risk = 1 / (1 + exp(-linear_score(model)))
    return examples.select("vehicle_id", "bucket", "overheated", risk.alias("risk"))


def evaluate_risk_scores(predictions: DataFrame) -> dict[str, float | None]:
    """Return total and positive counts and ROC AUC, which is ``None`` unless both classes occur."""
    total, positives = predictions.agg(count("*"), count_if("overheated")).first()
    auc = None
    if 0 < positives < total:
        labelled = predictions.select(
            "risk", col("overheated").cast("double").alias("label")
        )
        auc = BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(labelled)
    return {"examples": total, "overheated": positives, "area_under_roc": auc}
