"""Linear models on hashed categorical and numeric features, fitted with MLlib and scored as column expressions."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Pipeline
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Over-allocate buckets to keep hash collisions rare. At the cap, collisions increase but no value is dropped.
_HASH_BUCKETS_PER_VALUE = 64
_MAX_HASH_BUCKETS = 2**18


@dataclass(frozen=True)
class AdditiveModel:
    """An intercept, hashed coefficients for categorical features of any cardinality, and numeric feature slopes."""

    intercept: float
    categories: Sequence[str]
    effects: list[float]
    slopes: Mapping[str, float]

    def score(self) -> Column:
        """Return the linear predictor as an expression over the feature columns used in training."""
        effects = F.from_json(F.lit(json.dumps(self.effects)), "array<double>")
        numeric_score = sum(
            (F.col(name) * slope for name, slope in self.slopes.items()),
            F.lit(self.intercept),
        )

        def add_effect(acc: Column, token: Column) -> Column:
            # For integer tokens, this matches the bucket index that ``HashingTF`` assigns.
            return acc + effects[F.pmod(F.hash(token), len(self.effects))]

        return F.aggregate(_hash_categories(self.categories), numeric_score, add_effect)


def fit_additive(
    train_df: DataFrame,
    categorical_cols: Sequence[str],
    numeric_cols: Sequence[str],
    estimator: Estimator,
) -> AdditiveModel:
    """Fit a linear or logistic regression on the given columns. ``estimator`` must use an iterative solver."""
    hashed = train_df.withColumn("tokens", _hash_categories(categorical_cols))
    (cardinality,) = (
        hashed.select(F.explode("tokens").alias("token"))
        .agg(F.approx_count_distinct("token"))
        .first()
    )
    num_buckets = min(
        1 << (cardinality * _HASH_BUCKETS_PER_VALUE).bit_length(), _MAX_HASH_BUCKETS
    )
    stages = [
        HashingTF(inputCol="tokens", outputCol="one_hot", numFeatures=num_buckets),
        VectorAssembler(inputCols=[*numeric_cols, "one_hot"], outputCol="features"),
        estimator,
    ]
    model = Pipeline(stages=stages).fit(hashed).stages[-1]
    weights = model.coefficients.toArray().tolist()
    return AdditiveModel(
        model.intercept,
        categorical_cols,
        weights[len(numeric_cols) :],
        dict(zip(numeric_cols, weights)),
    )


def _hash_categories(categorical_cols: Sequence[str]) -> Column:
    """Hash each categorical column's name and value, or only its name if the value is null."""
    return F.array(
        *(
            F.xxhash64(F.lit(name), F.col(name).cast("string"))
            for name in categorical_cols
        )
    )
