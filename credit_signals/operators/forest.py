"""MLlib random forest PD model, used as a non-linear benchmark for the explainable model."""

from collections.abc import Sequence

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, when

from credit_signals.functions.draws import SEED
from credit_signals.schemas import LABEL, MODEL_INPUTS

_FEATURES_COL = "features"
_WEIGHT_COL = "_class_weight"


def assemble_features(
    df: DataFrame, input_cols: Sequence[str] = MODEL_INPUTS
) -> DataFrame:
    """Assemble the unscaled input columns into a ``features`` vector for MLlib estimators."""
    return VectorAssembler(
        inputCols=list(input_cols), outputCol=_FEATURES_COL, handleInvalid="error"
    ).transform(df)


def fit_forest(
    df: DataFrame,
    input_cols: Sequence[str] = MODEL_INPUTS,
    label_col: str = LABEL,
    num_trees: int = 12,
    max_depth: int = 5,
    min_leaf_rows: int = 25,
    seed: int = SEED,
) -> RandomForestClassificationModel:
    """Fit a random forest on training data that contains both classes.

    All trees are trained in the same ``max_depth`` passes, whereas boosting would need that many per tree.

    MLlib merges leaves with the same majority class, which prunes every split when defaults are rare. To avoid this,
    both classes get the same total weight. The weights are saved as the model's ``thresholds``, and scoring divides
    the class probabilities by them.
    """
    is_default = col(label_col) == 1
    non_default_count, default_count = df.agg(
        count_if(~is_default), count_if(is_default)
    ).first()
    default_weight = (
        non_default_count / default_count
        if non_default_count and default_count
        else 1.0
    )
    classifier = RandomForestClassifier(
        featuresCol=_FEATURES_COL,
        labelCol=label_col,
        weightCol=_WEIGHT_COL,
        numTrees=num_trees,
        maxDepth=max_depth,
        minInstancesPerNode=min_leaf_rows,
        featureSubsetStrategy="0.75",
        seed=seed,
    ).setThresholds([1.0, default_weight])
    return classifier.fit(
        assemble_features(df, input_cols).withColumn(
            _WEIGHT_COL, when(is_default, default_weight).otherwise(1.0)
        )
    )


def score_with_forest(
    model: RandomForestClassificationModel,
    df: DataFrame,
    input_cols: Sequence[str] = MODEL_INPUTS,
) -> DataFrame:
    """Add the predicted PD as ``y_score``, corrected for the class weights used in training."""
    predictions = model.transform(assemble_features(df, input_cols))
    weights = model.getThresholds() if model.isDefined("thresholds") else [1.0, 1.0]
    probabilities = vector_to_array(predictions["probability"])
    non_default_score, default_score = (
        probabilities[index] / weight for index, weight in enumerate(weights)
    )
    return predictions.select(
        *df.columns,
        (default_score / (non_default_score + default_score)).alias("y_score")
    )
