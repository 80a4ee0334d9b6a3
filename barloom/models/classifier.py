"""Spark ML classifiers over an ``inputs`` array, a ``label`` and optionally a ``weight``."""

import json
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    LogisticRegression,
    MultilayerPerceptronClassifier,
    RandomForestClassifier,
)
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame

from barloom.functions.literals import number
from barloom.functions.statistics import argmax
from barloom.operators.relational import select_columns
from barloom.session import materialize
from barloom.sinks.folders import Folder
from barloom.sinks.output import Output

MODEL_SUBDIR = "model"

_PIPELINE_SUBDIR = "pipeline"
_METADATA_FILE = "inputs.json"
_L2_REG_PARAM = 1e-2
_UNLIMITED_ITERATIONS = 2**31 - 1
_LOGISTIC_TOLERANCE = 1e-3
_HIDDEN_UNITS = 8
# Minimum fraction of the total sample weight in a leaf node.
_MIN_LEAF_FRACTION = 0.002
_PLACEHOLDER_WEIGHT = 1e-6
_SEED = 7


class ModelError(RuntimeError):
    """Raised when a saved model is missing, unreadable or incompatible with the requested inputs."""


@dataclass(frozen=True)
class Classifier:
    """A fitted pipeline and JSON-serializable metadata describing its expected ``inputs``."""

    pipeline: PipelineModel
    inputs: dict

    def score(self, rows: DataFrame) -> DataFrame:
        """Replace ``inputs`` with class ``probabilities`` and the ``predicted`` class. Ties go to the lowest class."""
        passthrough_columns = [name for name in rows.columns if name != "inputs"]
        scored_df = self.pipeline.transform(
            rows.withColumn("vector", array_to_vector("inputs"))
        )
        scored_df = scored_df.select(
            *passthrough_columns, vector_to_array("probability").alias("probabilities")
        )
        return select_columns(
            scored_df, "*", predicted=f"tinyint({argmax('probabilities')})"
        )

    def save(self, output: Output) -> None:
        def write_model(folder: Folder) -> None:
            self.pipeline.save((folder / _PIPELINE_SUBDIR).path)
            folder.write_text(_METADATA_FILE, json.dumps(self.inputs))

        output.publish(MODEL_SUBDIR, write_model)

    @classmethod
    def load(cls, output: Output, inputs: dict) -> "Classifier":
        """Load the latest model from ``output`` and validate that its metadata matches ``inputs``."""
        try:
            folder = output.current(MODEL_SUBDIR)
            saved_inputs = json.loads(folder.read_text(_METADATA_FILE))
            pipeline = PipelineModel.load((folder / _PIPELINE_SUBDIR).path)
        except (OSError, ValueError, Py4JJavaError, PySparkException) as error:
            raise ModelError(
                f"No readable model under {output.folder.path}/{MODEL_SUBDIR}"
            ) from error
        if saved_inputs != json.loads(json.dumps(inputs)):
            raise ModelError(
                f"The model in {folder.path} expects {saved_inputs}, not {inputs}"
            )
        return cls(pipeline, inputs)


def fit_logistic(
    train_df: DataFrame, num_features: int, num_classes: int
) -> tuple[PipelineModel, int]:
    """Fit multinomial logistic regression with a small L2 penalty. Return the model and its iteration count."""
    estimator = LogisticRegression(
        featuresCol="vector",
        family="multinomial",
        regParam=_L2_REG_PARAM,
        maxIter=_UNLIMITED_ITERATIONS,
        tol=_LOGISTIC_TOLERANCE,
        weightCol="weight" if "weight" in train_df.columns else "",
    )
    model = estimator.fit(
        _to_feature_vectors(
            _add_placeholder_samples(train_df, num_features, num_classes)
        )
    )
    return PipelineModel([model]), model.summary.totalIterations


def fit_forest(
    train_df: DataFrame,
    num_features: int,
    num_classes: int,
    num_trees: int,
    max_depth: int,
) -> PipelineModel:
    """Fit a weighted random forest without bootstrapping. Each split considers a random third of the features."""
    estimator = RandomForestClassifier(
        featuresCol="vector",
        weightCol="weight",
        numTrees=num_trees,
        maxDepth=max_depth,
        bootstrap=False,
        featureSubsetStrategy="onethird",
        minWeightFractionPerNode=_MIN_LEAF_FRACTION,
        seed=_SEED,
    )
    return PipelineModel(
        [
            estimator.fit(
                _to_feature_vectors(
                    _add_placeholder_samples(train_df, num_features, num_classes)
                )
            )
        ]
    )


def with_balanced_weights(samples_df: DataFrame, num_classes: int) -> DataFrame:
    """Add a ``weight`` column that gives every observed class the same total weight."""
    class_counts = samples_df.selectExpr(
        *(f"count_if(label = {label})" for label in range(num_classes))
    ).first()
    class_weights = (
        number(sum(class_counts) / num_classes / max(count, 1))
        for count in class_counts
    )
    return select_columns(
        samples_df, "*", weight=f"array({', '.join(class_weights)})[label]"
    )


def fit_network(
    train_df: DataFrame,
    validation_df: DataFrame,
    num_features: int,
    num_classes: int,
    max_epochs: int,
    patience: int,
    steps_per_epoch: int,
) -> tuple[PipelineModel, list[float]]:
    """Fit a small multilayer perceptron. Return the model and its validation log loss per epoch.

    Each epoch runs ``steps_per_epoch`` full-batch L-BFGS iterations. Training stops early after
    ``patience`` consecutive epochs without an improvement in validation loss.
    """
    train_df = _to_feature_vectors(
        _add_placeholder_samples(train_df, num_features, num_classes)
    )
    scaler = StandardScaler(inputCol="vector", outputCol="scaled", withMean=True).fit(
        train_df
    )
    train_df = materialize(scaler.transform(train_df).select("scaled", "label"))
    validation_df = materialize(
        scaler.transform(_to_feature_vectors(validation_df)).select("scaled", "label")
    )
    estimator = MultilayerPerceptronClassifier(
        featuresCol="scaled",
        layers=[num_features, _HIDDEN_UNITS, num_classes],
        maxIter=steps_per_epoch,
        seed=_SEED,
    )
    losses = []
    while True:
        network = estimator.fit(train_df)
        scored_df = network.transform(validation_df).select(
            "label", vector_to_array("probability").alias("chances")
        )
        losses.append(
            scored_df.selectExpr(
                "coalesce(avg(-ln(greatest(chances[int(label)], 1e-15D))), 0D)"
            ).first()[0]
        )
        if (
            len(losses) >= max_epochs
            or len(losses) - 1 - losses.index(min(losses)) >= patience
        ):
            return PipelineModel([scaler, network]), losses
        estimator.setInitialWeights(network.weights)


def _add_placeholder_samples(
    train_df: DataFrame, num_features: int, num_classes: int
) -> DataFrame:
    """Add one all-zero sample per class, so that a class missing from a short history keeps a small probability."""
    labels_df = train_df.sparkSession.range(num_classes, numPartitions=1)
    placeholders_df = select_columns(
        labels_df,
        inputs=f"array_repeat(0F, {num_features})",
        label="id",
        weight=number(_PLACEHOLDER_WEIGHT),
    )
    columns = [name for name in placeholders_df.columns if name in train_df.columns]
    return train_df.select(columns).union(placeholders_df.select(columns))


def _to_feature_vectors(samples_df: DataFrame) -> DataFrame:
    weight_columns = {"weight"}.intersection(samples_df.columns)
    return samples_df.select(
        array_to_vector("inputs").alias("vector"),
        samples_df["label"].cast("double"),
        *weight_columns,
    )
