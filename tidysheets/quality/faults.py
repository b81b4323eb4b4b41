"""Supervised detection of data entry errors, trained on manually reviewed rows."""

from datetime import UTC, datetime

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidysheets.functions.arrays import sorted_median
from tidysheets.functions.measures import NUM_MEASURES
from tidysheets.functions.text import array_of, count_true, comma_join
from tidysheets.jobs import job
from tidysheets.model import MONTH_MEASURES
from tidysheets.operators.phases import with_balancing_shifts
from tidysheets.session import materialize
from tidysheets.sources.inputs import read_input
from tidysheets.sources.lake import Lake

# Indicators of a misplaced decimal point, running totals, a constant value for all months, and unrepaired rotation.
# They are ratios and counts, so they generalize to other sources, products and years.
FEATURES = {
    "highest_over_typical": "array_max(logs) - typical",
    "typical_over_lowest": "typical - array_min(logs)",
    "farthest_from_typical": "greatest(array_max(logs) - typical, typical - array_min(logs))",
    "largest_jump": "greatest(array_max(steps), -array_min(steps))",
    "largest_fall": "-array_min(steps)",
    "share_of_rises": "try_divide(size(filter(steps, step -> step > 0)), size(steps))",
    "share_of_falls": "try_divide(size(filter(steps, step -> step < 0)), size(steps))",
    "share_of_distinct_months": "try_divide(size(array_distinct(logs)), size(logs))",
    "last_over_first": "get(logs, size(logs) - 1) - get(logs, 0)",
    "total_over_highest": "ln(vol_total) - array_max(logs)",
    "balanced": f"bit_get(balancing, {NUM_MEASURES - 1})",
    "balanced_only_if_rotated": f"if(balancing > 0 AND bit_get(balancing, {NUM_MEASURES - 1}) = 0, 1, 0)",
    "months_above_zero": "size(logs)",
    "months_at_zero": count_true(f"{month} = 0" for month in MONTH_MEASURES),
}


def with_features(df: DataFrame) -> DataFrame:
    """Add the `features` vector, which is derived only from the thirteen measures and is never null."""
    log_volumes = with_balancing_shifts(df).selectExpr(
        "*",
        f"array_compact(array({comma_join(f'ln({month})' for month in MONTH_MEASURES)})) AS logs",
    )
    feature_inputs = log_volumes.selectExpr(
        "*",
        f"{sorted_median('sort_array(logs)')} AS typical",
        "array_compact(transform(logs, (value, place) -> value - get(logs, place - 1))) AS steps",
    )
    features_expr = array_of(
        f"coalesce(CAST({feature} AS DOUBLE), 0D)" for feature in FEATURES.values()
    )
    return feature_inputs.select(
        *df.columns, array_to_vector(F.expr(features_expr)).alias("features")
    )


def train_fault_model(examples: DataFrame, path: str, seed: int = 0) -> None:
    """Fit a random forest on rows with `features` and a `faulty` label, and save it to `path`, which must not exist.

    Regression on 0/1 labels estimates the fault probability and still works when only one class is present. With
    no labelled rows, the model predicts 0.5 for every row.
    """
    labelled = examples.filter("faulty IS NOT NULL").selectExpr(
        "features", "if(faulty, 1D, 0D) AS label"
    )
    if labelled.isEmpty():
        zero_vector = array_to_vector(F.array_repeat(F.lit(0.0), len(FEATURES))).alias(
            "features"
        )
        labelled = examples.sparkSession.range(1).select(
            zero_vector, F.lit(0.5).alias("label")
        )
    regressor = RandomForestRegressor(
        numTrees=40, maxDepth=5, minInstancesPerNode=4, bootstrap=False, seed=seed
    )
    regressor.fit(labelled).save(path)


def score_with_model(df: DataFrame, path: str) -> DataFrame:
    """Replace `features` with a `score` between 0 and 1, using the model saved at `path`."""
    scored = RandomForestRegressionModel.load(path).transform(df)
    return scored.withColumnRenamed("prediction", "score").drop("features")


@job
def score_faulty_rows(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    holdout_year: int = 2023,
) -> DataFrame:
    """Estimate the fault probability of every row sampled for manual review, so that reviews can be prioritized.

    The model is trained only on labels from years before `holdout_year`; the other rows are marked `held_out` for
    out-of-sample evaluation. Each run saves its model to a new directory under `models/faulty_rows` and scores
    with the saved model.
    """
    model_path = f"{Lake(spark, out).root}/models/faulty_rows/{datetime.now(UTC):%Y%m%dT%H%M%S.%f}"
    featurized = with_features(read_input(spark, data_dir, "reviewed_rows"))
    examples = materialize(
        featurized.selectExpr(
            "review_id",
            f"coalesce(ano >= {holdout_year:d}, true) AS held_out",
            "faulty",
            "features",
        )
    )
    train_fault_model(examples.filter("NOT held_out"), model_path)
    return score_with_model(examples, model_path)
