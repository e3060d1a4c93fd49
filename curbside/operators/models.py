"""Linear models over categorical features and one numeric feature, trained with MLlib and saved to shared storage."""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.ml import Estimator
from pyspark.ml.classification import Classifier
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    floor,
    from_json,
    greatest,
    lit,
    try_element_at,
)

from curbside.operators.joins import null_safe_join
from curbside.storage import Folder
from curbside.workspace import materialize_with_count, write_and_read

_MAX_LEVELS = 2**31 - 1
_WEIGHTS_FILE = "weights.json"
_EFFECTS_FOLDER = "effects"
_LOG = logging.getLogger(__name__)


@dataclass(frozen=True)
class FeatureSpec:
    """The input features of a model.

    Attributes:
        categories: Categorical features by name. Each level gets a weight, and null is a separate level.
        number: A numeric feature, modelled as a piecewise linear function. Null is treated as 0.
        knots: Breakpoints of that function, in ascending order. The outer segments extrapolate linearly.
        resolution: Bin width for the numeric feature. Training examples in the same bin may be aggregated.
        group: For regressions, a high-cardinality feature such as the city. Its fixed effects are stored in a table.
    """

    categories: Mapping[str, Column]
    number: Column
    knots: Sequence[float]
    resolution: float
    group: Column | None = None

    def described(self) -> dict[str, Column]:
        """Return the feature columns by name: one per categorical feature, plus ``_group`` and ``_number``."""
        group = lit(None) if self.group is None else self.group
        other_cols = {
            "_group": group.cast("string"),
            "_number": coalesce(self.number, lit(0.0)),
        }
        return {
            f"_{name}": value for name, value in self.categories.items()
        } | other_cols

    def levels(self) -> list[Column]:
        """Return a ``name=value`` token per categorical feature, using the columns from :meth:`described`."""
        return [
            concat_ws("=", lit(name), col(f"_{name}").cast("string"))
            for name in self.categories
        ]

    def segments(self) -> list[Column]:
        """Return the numeric feature and one hinge term per knot, using the columns from :meth:`described`."""
        return [
            col("_number"),
            *(greatest(col("_number") - knot, lit(0.0)) for knot in self.knots),
        ]


@dataclass(frozen=True)
class LinearModel:
    """A fitted model: an intercept, level weights, segment slopes and a table of one ``_effect`` per ``_group``."""

    intercept: float = 0.0
    weights: dict[str, float] = field(default_factory=dict)
    slopes: Sequence[float] = ()
    effects: DataFrame | None = None

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LinearModel:
        """Load a model saved by :func:`train`."""
        folder = Folder(spark, path)
        effects = (
            spark.read.parquet(folder / _EFFECTS_FOLDER)
            if folder.contains(_EFFECTS_FOLDER)
            else None
        )
        return cls(**json.loads(folder.read_text(_WEIGHTS_FILE)), effects=effects)

    def score(self, df: DataFrame, features: FeatureSpec, output_col: str) -> DataFrame:
        """Add the linear predictor as a column. Unseen levels and groups contribute 0, roughly the average effect."""
        features_df = df.withColumns(features.described())
        prediction = self.shared_part(features)
        if self.effects is not None:
            features_df = null_safe_join(features_df, self.effects, ["_group"], "left")
            prediction += coalesce("_effect", lit(0.0))
        return features_df.select(*df.columns, prediction.alias(output_col))

    def shared_part(self, features: FeatureSpec) -> Column:
        """Return the linear predictor without group effects, using the columns from :meth:`FeatureSpec.described`."""
        weights = from_json(lit(json.dumps(self.weights)), "map<string, double>")
        terms = [
            coalesce(try_element_at(weights, level), lit(0.0))
            for level in features.levels()
        ]
        terms += [
            segment * slope
            for segment, slope in zip(features.segments(), self.slopes, strict=False)
        ]
        return sum(terms, lit(self.intercept))


def train(
    examples: DataFrame,
    features: FeatureSpec,
    label: Column,
    estimator: Estimator,
    path: str,
) -> LinearModel:
    """Fit ``estimator`` on all examples and save the model to a new folder. With no examples, it always scores 0.

    Similar examples are pre-aggregated into one row weighted by their count. That aggregation is the only scan of
    the input; MLlib iterates over a table whose size is bounded by the number of feature combinations.
    """
    feature_cols = features.described()
    group_keys = [
        *(name for name in feature_cols if name != "_number"),
        floor(col("_number") / features.resolution),
    ]
    if isinstance(estimator, Classifier):
        group_keys.append(label)
    weighted_df = (
        examples.withColumns(feature_cols)
        .groupBy(*group_keys)
        .agg(
            avg("_number").alias("_number"),
            avg(label).alias("label"),
            count("*").alias("weight"),
        )
    )
    weighted_df, row_count = materialize_with_count(
        weighted_df.select(*feature_cols, "label", "weight"), "examples"
    )
    folder = Folder(examples.sparkSession, path)
    model = LinearModel()
    if not row_count:
        _LOG.warning(
            "there are no examples to learn from, so the model at %s is a constant",
            path,
        )
    else:
        model = _fit_shared_weights(weighted_df, features, estimator)
        if features.group is not None:
            model = _with_group_effects(
                model, weighted_df, features, folder / _EFFECTS_FOLDER
            )
    params = {
        "intercept": model.intercept,
        "weights": model.weights,
        "slopes": model.slopes,
    }
    folder.publish_text(_WEIGHTS_FILE, json.dumps(params))
    return model


def _fit_shared_weights(
    examples: DataFrame, features: FeatureSpec, estimator: Estimator
) -> LinearModel:
    """Fit the coefficients shared by all groups.

    With per-group feature means as extra regressors, least squares gives the same weights as it would with an
    indicator for every group (Mundlak, 1978), so the feature count does not depend on the number of groups.
    """
    encoded_cols = {
        "levels": array(*features.levels()),
        "segments": array_to_vector(array(*features.segments())),
    }
    examples = examples.withColumns(encoded_cols)
    vectorizer = CountVectorizer(
        inputCol="levels", outputCol="indicators", vocabSize=_MAX_LEVELS
    ).fit(examples)
    row_assembler = VectorAssembler(
        inputCols=["indicators", "segments"], outputCol="own"
    )
    examples = row_assembler.transform(vectorizer.transform(examples))
    input_cols = ["own"]
    if features.group is not None:
        group_means = examples.groupBy("_group").agg(
            Summarizer.mean(col("own"), col("weight")).alias("usual")
        )
        examples = null_safe_join(examples, group_means, ["_group"])
        input_cols = ["own", "usual"]
    assembler = VectorAssembler(inputCols=input_cols, outputCol="features")
    fitted = estimator.setWeightCol("weight").fit(assembler.transform(examples))
    coefficients = fitted.coefficients.toArray().tolist()
    slopes = coefficients[len(vectorizer.vocabulary) :][: len(features.knots) + 1]
    return LinearModel(
        fitted.intercept,
        dict(zip(vectorizer.vocabulary, coefficients, strict=False)),
        slopes,
    )


def _with_group_effects(
    model: LinearModel, examples: DataFrame, features: FeatureSpec, path: str
) -> LinearModel:
    """Save each group's centred mean residual as its effect, and add the overall mean residual to the intercept."""
    mean_residual = F.sum(
        (col("label") - model.shared_part(features)) * col("weight")
    ) / F.sum("weight")
    (overall_mean,) = examples.agg(mean_residual).first()
    effects = write_and_read(
        examples.groupBy("_group").agg((mean_residual - overall_mean).alias("_effect")),
        path,
    )
    return replace(model, intercept=model.intercept + overall_mean, effects=effects)
