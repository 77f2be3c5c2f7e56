"""Classifiers over terms, which are either words or encoded categorical values.

Each classifier takes examples with a ``terms`` array and an ``in_training`` flag, trains only on the flagged
rows and predicts for all rows.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import HashingTF, VarianceThresholdSelector
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docmart.functions.predicates import all_not_null
from docmart.session import checkpointed

# Size of the hashed feature space. All terms, however rare, are hashed into it, so model size stays bounded.
NUM_FEATURES = 2**16
# L2 penalty on the summed loss. It keeps rare terms from dominating and has less effect on larger training sets.
REGULARIZATION_STRENGTH = 5.0


def words(text: Column | str) -> Column:
    """Tokenize text in any script into lowercase words and symbols. Null yields an empty array."""
    return F.coalesce(
        F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{N}]+|\p{So}"), 0),
        F.array(),
    )


def term(name: str, *values: Column) -> Column:
    """Encode the value of a categorical feature as a term."""
    return F.concat_ws("=", F.lit(name), *values, F.lit(""))


def with_predicted_probability(
    examples: DataFrame, label_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col``, the probability that ``label_col`` is true, using logistic regression on the terms.

    If the training set does not contain both classes, every row gets the Laplace-smoothed base rate.
    """
    examples = checkpointed(examples)
    num_training, num_positive = (
        examples.filter("in_training").agg(F.count("*"), F.count_if(label_col)).first()
    )
    if num_positive in (0, num_training):
        return examples.withColumn(
            output_col, F.lit((num_positive + 1) / (num_training + 2))
        )
    features_df = _with_hashed_features(examples).withColumnRenamed(
        "term_flags", "features"
    )
    estimator = LogisticRegression(
        regParam=REGULARIZATION_STRENGTH / num_training,
        standardization=False,
        maxIter=50,
        tol=1e-4,
    )
    model = estimator.fit(
        features_df.filter("in_training").select(
            "features", F.col(label_col).cast("double").alias("label")
        )
    )
    return model.transform(features_df).select(
        *examples.columns, vector_to_array(F.col("probability"))[1].alias(output_col)
    )


def with_predicted_class(
    examples: DataFrame, label_col: str, output_col: str, default: str
) -> DataFrame:
    """Add ``output_col``, the most likely value of the low-cardinality ``label_col``, using naive Bayes.

    If the training set has no labels, every row gets ``default``.
    """
    examples = checkpointed(examples)
    (classes,) = (
        examples.filter("in_training")
        .agg(F.sort_array(F.collect_set(label_col)))
        .first()
    )
    if len(classes) < 2:
        return examples.withColumn(
            output_col, F.lit(classes[0] if classes else default)
        )
    features_df = _with_hashed_features(examples)
    # Drop features absent from the training set, which would otherwise absorb nearly all of the smoothing mass.
    selector_model = VarianceThresholdSelector(
        featuresCol="term_flags", outputCol="used"
    ).fit(features_df.filter("in_training"))
    if selector_model.selectedFeatures:
        features_df = selector_model.transform(features_df).withColumn(
            "term_flags", F.col("used")
        )
    training_df = features_df.filter("in_training").filter(all_not_null(label_col))
    class_index = (F.array_position(F.lit(classes), F.col(label_col)) - 1).alias(
        "label"
    )
    model = NaiveBayes(featuresCol="term_flags").fit(
        training_df.select("term_flags", class_index)
    )
    predicted_class = F.get(F.lit(classes), F.col("prediction").cast("int"))
    return model.transform(features_df).select(
        *examples.columns, predicted_class.alias(output_col)
    )


def _with_hashed_features(examples: DataFrame) -> DataFrame:
    """Add ``term_flags``, a binary feature vector of each example's hashed terms."""
    return HashingTF(
        inputCol="terms", outputCol="term_flags", numFeatures=NUM_FEATURES, binary=True
    ).transform(examples)
