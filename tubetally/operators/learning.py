"""Fitting small networks with Spark, keeping the weights that do best on held-out rows."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tubetally.session import folder_exists


@dataclass
class Network:
    """A fitted multilayer perceptron that numpy can apply inside a task."""

    layers: list[int]
    weights: list[float]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Class probabilities of each row: sigmoid layers, then a softmax."""
        weights, at, values = np.asarray(self.weights), 0, features.astype(np.float64)
        for i, (wide, out) in enumerate(zip(self.layers, self.layers[1:], strict=False)):
            matrix = weights[at : at + wide * out].reshape(wide, out)
            values = values @ matrix + weights[at + wide * out : at + wide * out + out]
            at += (wide + 1) * out
            if i < len(self.layers) - 2:
                values = 1 / (1 + np.exp(-values.clip(-50, 50)))
        values = np.exp(values - values.max(axis=1, keepdims=True))
        return values / values.sum(axis=1, keepdims=True)

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> Network:
        return cls(**json.loads(text))


@dataclass
class Epoch:
    """What one round of fitting reached. Precision and recall leave out the background class."""

    epoch: int
    train_loss: float
    val_loss: float
    precision: float | None
    recall: float | None
    kept: bool = False


def _share(part: Column, of: Column) -> Column:
    return F.try_divide(F.count_if(part & of).cast("double"), F.count_if(of).cast("double"))


def fit_network(
    train: DataFrame, valid: DataFrame, hidden: list[int], classes: int, background: int, epochs: int = 5, steps: int = 12, seed: int = 0
) -> tuple[Network | None, list[Epoch]]:
    """Fit on ``features array<double>, label int`` rows; return the best network and its log.

    Each epoch goes on for ``steps`` steps from the weights of the one before. The
    epoch with the lowest loss on ``valid`` is kept. Without rows to learn from
    there is no network and no epoch. Gradients are summed over
    the cluster; only weights and losses reach the driver.
    """
    train, valid = (rows.select(array_to_vector("features").alias("features"), F.col("label").cast("double").alias("label")) for rows in (train, valid))
    first = train.first()
    if first is None:
        return None, []
    layers = [len(first.features), *hidden, classes]
    fitter = MultilayerPerceptronClassifier(layers=layers, maxIter=steps, seed=seed, tol=1e-9, blockSize=512)
    chance = F.greatest(F.get(vector_to_array("probability"), F.col("label").cast("int")), F.lit(1e-12))
    found, true, right = F.col("prediction") != background, F.col("label") != background, F.col("prediction") == F.col("label")
    measures = [F.avg(-F.log(chance)).alias("loss"), _share(right, found).alias("precision"), _share(right, true).alias("recall")]
    log: list[Epoch] = []
    best = None
    for epoch in range(1, epochs + 1):
        model = fitter.fit(train)
        reached, held_out = (model.transform(rows).agg(*measures).first() for rows in (train, valid))
        log.append(Epoch(epoch, reached.loss, float("nan") if held_out.loss is None else held_out.loss, held_out.precision, held_out.recall))
        if best is None or log[-1].val_loss < log[best].val_loss:
            best, network = epoch - 1, Network(layers, model.weights.toArray().tolist())
        fitter.setInitialWeights(Vectors.dense(model.weights.toArray()))
    log[best].kept = True
    return network, log


LOG = "epoch int, train_loss double, val_loss double, precision double, recall double, kept boolean"


def log_rows(spark: SparkSession, log: list[Epoch]) -> DataFrame:
    """The fitting log as a table, one row per epoch."""
    return spark.createDataFrame([tuple(asdict(epoch).values()) for epoch in log], LOG)


def save_network(spark: SparkSession, network: Network | None, path: str) -> None:
    """Add a network, if there is one, to those kept at ``path``."""
    if network is None:
        return
    row = spark.range(1).select(F.current_timestamp().alias("fitted_at"), F.lit(network.to_json()).alias("network"))
    row.write.mode("append").parquet(path)


def latest_network(spark: SparkSession, path: str) -> Network | None:
    """The network that was saved last, if there is one."""
    if not folder_exists(spark, path):
        return None
    latest = spark.read.parquet(path).agg(F.max_by("network", "fitted_at")).first()[0]
    return latest and Network.from_json(latest)
