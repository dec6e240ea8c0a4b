"""Cross-fitted logistic regression that produces out-of-fold predictions for every row."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher, HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hubweave.operators.rows import union_all
from hubweave.session import run_in_parallel
from hubweave.sources.files import create_scratch_folder

log = logging.getLogger(__name__)

FOLDS = 4
MAX_ITERATIONS = 100
TOLERANCE = 1e-3

# Feature hashing keeps the model size fixed regardless of input cardinality.
ATTRIBUTE_FEATURES = 2**13
CODE_FEATURES = 2**10


def collect_hashed_codes(code: Column | str) -> Column:
    """Aggregate a group's codes into a bounded-size set of hash buckets."""
    bucket = F.pmod(F.hash(code), F.lit(CODE_FEATURES))
    return F.collect_set(F.when(F.isnotnull(code), bucket))


def cross_fit(
    examples: DataFrame,
    keys: Sequence[str],
    feature_cols: Sequence[str],
    codes_col: str,
    num_classes: int,
    l2_penalty: float,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Return `keys`, `label` and the out-of-fold class `probabilities` for each row.

    The keys are used only for fold assignment. Each fold is scored by a model fit on the others.

    Args:
        examples: One row per key, with a `label` from 0 to `num_classes` - 1, or null if unknown.
        feature_cols: Feature columns. Strings are categorical and numbers are continuous.
        codes_col: An additional feature column, built by `collect_hashed_codes`.
        l2_penalty: L2 regularisation strength relative to the total log-likelihood, so its effect
            shrinks as the training set grows.
        max_iterations: Iteration limit. An unconverged model is still used, with a warning.
    """
    spark = examples.sparkSession
    fold = F.pmod(F.xxhash64(*keys), F.lit(FOLDS)).alias("fold")
    features_df = _with_features(examples, feature_cols, codes_col).select(
        *keys, "label", fold, "features"
    )
    train_filters = [
        F.isnotnull("label") & (F.col("fold") != held_out) for held_out in range(FOLDS)
    ]
    train_counts = {
        f"without_{held_out}": F.count_if(cond)
        for held_out, cond in enumerate(train_filters)
    }
    work = create_scratch_folder(spark, "models")
    features_df, metrics = work.materialize(features_df, **train_counts)

    def score_fold(held_out: int) -> DataFrame:
        test_df = features_df.filter(F.col("fold") == held_out)
        train_size = metrics[f"without_{held_out}"]
        if not train_size:
            return test_df.withColumn(
                "probabilities", F.lit([1 / num_classes] * num_classes)
            )
        estimator = LogisticRegression(
            family="binomial" if num_classes == 2 else "multinomial",
            regParam=l2_penalty / train_size,
            standardization=False,
            maxIter=max_iterations,
            tol=TOLERANCE,
        )
        fitted = estimator.fit(features_df.filter(train_filters[held_out]))
        if fitted.summary.totalIterations >= max_iterations:
            log.warning(
                "fold %d has not converged after %d iterations",
                held_out,
                max_iterations,
            )
        # Save and reload to drop the training summary, which cannot be serialised to executors.
        model_path = (work / f"without-fold-{held_out}").path
        fitted.save(model_path)
        model = LogisticRegressionModel.load(model_path)
        return model.transform(test_df).withColumn(
            "probabilities", vector_to_array("probability")
        )

    scored_folds = run_in_parallel(
        spark, [partial(score_fold, held_out) for held_out in range(FOLDS)]
    )
    return union_all(df.select(*keys, "label", "probabilities") for df in scored_folds)


def _with_features(
    examples: DataFrame, feature_cols: Sequence[str], codes_col: str
) -> DataFrame:
    examples = examples.withColumn(codes_col, F.coalesce(codes_col, F.array()))
    for stage in (
        FeatureHasher(
            inputCols=feature_cols, outputCol="_own", numFeatures=ATTRIBUTE_FEATURES
        ),
        HashingTF(
            inputCol=codes_col,
            outputCol="_held",
            numFeatures=4 * CODE_FEATURES,
            binary=True,
        ),
        VectorAssembler(inputCols=["_own", "_held"], outputCol="features"),
    ):
        examples = stage.transform(examples)
    return examples
