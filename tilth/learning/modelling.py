"""Training, scoring and evaluation of binary classifiers."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from itertools import pairwise

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilth.functions.numeric import clip, safe_divide
from tilth.operators.rows import union_by_name
from tilth.operators.windows import running_total
from tilth.sources.scratch import checkpoint

HOLDOUT_START = date(2026, 2, 1)
NUM_HASH_BUCKETS = 512
RIDGE_PENALTY = 0.03
NUM_SCORE_BINS = 100_000


@dataclass(frozen=True)
class PiecewiseLinearFeature:
    """A numeric feature, rounded to the nearest ``step``, whose effect is linear between knots and flat outside them.

    Clipping limits the effect of outliers such as a stuck sensor. Missing values are flagged and imputed with
    ``typical``.
    """

    name: str
    knots: Sequence[float]
    typical: float
    step: float

    def level(self) -> Column:
        """Return the input clipped to the knot range and rounded to the nearest ``step``."""
        return (
            F.rint(
                clip(F.col(self.name).cast("double"), self.knots[0], self.knots[-1])
                / self.step
            )
            * self.step
        )

    def features(self) -> list[str]:
        """Return SQL expressions for one ramp feature per knot interval, plus a missing-value indicator."""
        imputed = f"coalesce({self.name}_level, {self.typical})"
        ramps = [
            f"least(greatest(({imputed} - {low}) / ({high} - {low}), 0), 1)"
            for low, high in pairwise(self.knots)
        ]
        return [*ramps, f"double({self.name}_level IS NULL)"]


@dataclass(frozen=True)
class Classifier:
    """A logistic regression on piecewise linear and categorical features.

    Categorical features are hashed into a fixed number of buckets, so unseen and null values need no special handling
    and high-cardinality free text can't inflate the model size.
    """

    curves: Sequence[PiecewiseLinearFeature]
    categories: Sequence[str] = ()

    def train(self, df: DataFrame, label_col: str, path: str) -> None:
        """Fit on rows with a non-null boolean ``label_col`` and save the model to ``path``, overwriting any there.

        Rows with identical features and label are first aggregated into weighted examples, whose number is bounded by
        the features' step sizes. The optimiser iterates over those, so the input is scanned only once.
        """
        binned_cols = self._levels()
        labelled_df = df.withColumns(
            {**binned_cols, "label": F.col(label_col).cast("double")}
        ).filter(F.col("label").isNotNull())
        weighted_df = labelled_df.groupBy(*binned_cols, *self.categories, "label").agg(
            F.count("*").alias("weight")
        )
        # Add-one smoothing: one all-null example per class keeps the model defined if the data lacks either class.
        prior_df = df.sparkSession.range(2, numPartitions=1).selectExpr(
            "double(id) AS label", "1L AS weight"
        )

        stages = [
            LogisticRegression(
                family="binomial", weightCol="weight", regParam=RIDGE_PENALTY, tol=1e-4
            )
        ]
        if self.categories:
            hasher = FeatureHasher(
                inputCols=list(self.categories),
                outputCol="slots",
                numFeatures=NUM_HASH_BUCKETS,
            )
            stages = [
                hasher,
                VectorAssembler(inputCols=["numbers", "slots"], outputCol="features"),
                *stages,
            ]
        # Sort the examples so that training is deterministic.
        train_df = checkpoint(
            union_by_name([weighted_df, prior_df]).orderBy(weighted_df.columns)
        )
        Pipeline(stages=stages).fit(
            self._with_vector(train_df)
        ).write().overwrite().save(path)

    def score(self, df: DataFrame, path: str, output_col: str) -> DataFrame:
        """Add ``output_col`` with the positive-class probability predicted by the model saved at ``path``."""
        scored_df = PipelineModel.load(path).transform(
            self._with_vector(df.withColumns(self._levels()))
        )
        return scored_df.select(
            *df.columns, vector_to_array("probability")[1].alias(output_col)
        )

    def _levels(self) -> dict[str, Column]:
        return {f"{feature.name}_level": feature.level() for feature in self.curves}

    def _with_vector(self, df: DataFrame) -> DataFrame:
        feature_exprs = [expr for feature in self.curves for expr in feature.features()]
        # Without size metadata, MLlib runs a job to inspect the first vector, and fails on empty input.
        size_metadata = {"ml_attr": {"num_attrs": len(feature_exprs)}}
        vector = array_to_vector(F.expr(f"array({', '.join(feature_exprs)})"))
        return df.select(
            "*",
            vector.alias(
                "numbers" if self.categories else "features", metadata=size_metadata
            ),
        )


def evaluate_classifier(
    scored_df: DataFrame, label_col: str, probability_col: str
) -> DataFrame:
    """Return one row of metrics over the labelled rows: example count, positive count, ROC AUC and Brier score.

    Probabilities are binned at a resolution of ``1 / NUM_SCORE_BINS``, so ranking sorts at most one row per bin.
    """
    label = F.col(label_col)
    probability = F.col(probability_col)
    bins_df = scored_df.groupBy(F.rint(probability * NUM_SCORE_BINS).alias("step")).agg(
        F.count_if(label).alias("positives"),
        F.count_if(~label).alias("negatives"),
        F.sum((probability - label.cast("double")) ** 2).alias("squared_error"),
    )
    ranked_df = bins_df.withColumn(
        "beaten", running_total("negatives", "step") - F.col("negatives") / 2
    )
    positives = F.sum("positives")
    negatives = F.sum("negatives")
    return ranked_df.agg(
        (positives + negatives).alias("examples"),
        positives.alias("positives"),
        safe_divide(
            safe_divide(F.sum(F.col("positives") * F.col("beaten")), positives),
            negatives,
        ).alias("roc_area"),
        safe_divide(F.sum("squared_error"), positives + negatives).alias("brier_score"),
    )
