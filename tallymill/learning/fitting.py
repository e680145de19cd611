"""Fit, save and apply linear models on named, non-null feature columns."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.ml.util import MLWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.sources.scratch import materialize, scratch_folder
from tallymill.sources.warehouse import Warehouse

REGULARIZATION = 1e-4

# Iteratively reweighted least squares (IRLS) minimizes absolute error by weighting each example by
# its inverse residual. Flooring the residuals keeps the weights finite.
IRLS_ITERATIONS = 2
RESIDUAL_FLOOR = 0.05


def clip_to_bounds(value: Column, lower: float, upper: float) -> Column:
    """Replace null with 0 and clip to the bounds so that outliers don't dominate a fit."""
    return F.least(
        F.greatest(F.coalesce(value, F.lit(0.0)), F.lit(lower)), F.lit(upper)
    )


def fit_classifier(
    train_df: DataFrame, feature_cols: Sequence[str]
) -> LogisticRegressionModel:
    """Fit a logistic regression on the boolean ``label``, with ``weight`` as the sample weight."""
    estimator = LogisticRegression(weightCol="weight", regParam=REGULARIZATION)
    return estimator.fit(
        _with_feature_vector(
            _with_prior_examples(train_df, feature_cols, [0.0, 1.0]), feature_cols
        )
    )


def fit_median_regression(
    train_df: DataFrame, feature_cols: Sequence[str]
) -> LinearRegressionModel:
    """Fit a linear model of ``label`` that approximately minimizes absolute error times ``weight``."""
    estimator = LinearRegression(
        weightCol="weight", regParam=REGULARIZATION, solver="normal"
    )
    residual = F.greatest(
        F.abs(F.col("label") - F.col("prediction")), F.lit(RESIDUAL_FLOOR)
    )
    train_df = _with_prior_examples(train_df, feature_cols, [0.0])
    with scratch_folder(train_df.sparkSession) as scratch_dir:
        train_df = _with_feature_vector(
            materialize(train_df, scratch_dir), feature_cols
        )
        model = estimator.fit(train_df)
        for _ in range(IRLS_ITERATIONS):
            reweighted_df = model.transform(train_df).withColumn(
                "weight", F.col("weight") / residual
            )
            model = estimator.fit(reweighted_df.drop("prediction"))
    return model


def save_model(model: MLWritable, warehouse: Warehouse, name: str) -> None:
    """Save a model to a new directory, registering it as current only after the write succeeds."""
    registry = warehouse.table(f"_models/{name}")
    model_dir = registry.location.unique_child("model")
    model.save(model_dir.path)
    registry.annotate({"model": model_dir.name})


def model_exists(warehouse: Warehouse, name: str) -> bool:
    """Return whether a model has been saved under ``name``."""
    return "model" in warehouse.table(f"_models/{name}").notes


def with_probability(
    df: DataFrame, feature_cols: Sequence[str], warehouse: Warehouse, name: str
) -> DataFrame:
    """Add a ``score`` column with the saved classifier's positive-class probability."""
    model = LogisticRegressionModel.load(_model_path(warehouse, name))
    scored_df = model.transform(_with_feature_vector(df, feature_cols))
    return scored_df.select(
        *df.columns, vector_to_array(F.col("probability"))[1].alias("score")
    )


def with_prediction(
    df: DataFrame, feature_cols: Sequence[str], warehouse: Warehouse, name: str
) -> DataFrame:
    """Add a ``prediction`` column from the saved regression model."""
    model = LinearRegressionModel.load(_model_path(warehouse, name))
    return model.transform(_with_feature_vector(df, feature_cols)).drop("features")


def _model_path(warehouse: Warehouse, name: str) -> str:
    registry = warehouse.table(f"_models/{name}")
    if "model" not in registry.notes:
        raise FileNotFoundError(f"no model has been stored in {registry.location.path}")
    return (registry.location / registry.notes["model"]).path


def _with_feature_vector(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    return df.withColumn("features", array_to_vector(F.array(*feature_cols)))


def _with_prior_examples(
    train_df: DataFrame, feature_cols: Sequence[str], labels: list[float]
) -> DataFrame:
    """Add one example with all-zero features per label, so empty input still yields a usable model."""
    columns = [*feature_cols, "label", "weight"]
    prior_df = train_df.sparkSession.range(0, 1, numPartitions=1).select(
        *(F.lit(0.0) for _ in feature_cols), F.explode(F.lit(labels)), F.lit(1.0)
    )
    return train_df.select(*(F.col(name).cast("double") for name in columns)).union(
        prior_df
    )
