"""Spark ML estimator and model for the network, for use in a `Pipeline` or parameter search."""

from __future__ import annotations

from pyspark import ml
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasMaxIter, HasSeed, HasStepSize
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame

from seqframe.functions.numbers import mean_squared_error
from seqframe.operators.embedding import WordVectors
from seqframe.settings import Training, Windowing
from seqframe.sources.models import add_model, read_model
from seqframe.sources.store import Store
from seqframe.training.minibatches import shard_minibatches
from seqframe.training.network import Network
from seqframe.training.scoring import predict_next_vectors
from seqframe.training.state import Model, TrainingState
from seqframe.training.trainer import train_epochs

_VECTORS_TABLE = "word_vectors"


class _NextTokenParams(HasMaxIter, HasStepSize, HasSeed):
    """Shared params. `maxIter` is the number of epochs and `stepSize` is the learning rate."""

    context = Param(
        Params._dummy(), "context", "tokens per context", TypeConverters.toInt
    )
    overlap = Param(
        Params._dummy(), "overlap", "tokens shared by contexts", TypeConverters.toInt
    )
    frequency = Param(
        Params._dummy(), "frequency", "steps per averaging", TypeConverters.toInt
    )
    workers = Param(
        Params._dummy(), "workers", "workers; 0: one per core", TypeConverters.toInt
    )

    def __init__(self) -> None:
        super().__init__()
        self._setDefault(
            context=Windowing.context,
            overlap=Windowing.overlap,
            frequency=Training.frequency,
            workers=0,
            maxIter=Training.epochs,
            stepSize=Training.learning_rate,
            seed=Training.seed,
        )

    def _windowing(self) -> Windowing:
        return Windowing(self.getOrDefault("context"), self.getOrDefault("overlap"))


class NextTokenRegressor(ml.Estimator, _NextTokenParams):
    """Estimator that trains a randomly initialized `network` on blocks (`block_id`, `tokens`)."""

    def __init__(
        self, vectors: DataFrame, network: Network = Network(), **params: float
    ):
        super().__init__()
        self.vectors = WordVectors(vectors, network.dims)
        self.network = network
        self._set(**params)

    def _fit(self, dataset: DataFrame) -> NextTokenModel:
        averaging_args = (
            self.getOrDefault("frequency"),
            self.getOrDefault("workers") or None,
        )
        training = Training(self.getMaxIter(), self.getStepSize(), *averaging_args)
        initial_state = TrainingState(Model.untrained(self.network, self.getSeed()))
        with shard_minibatches(
            dataset, self.vectors, self._windowing(), training
        ) as shards:
            *_, final_state = initial_state, *train_epochs(
                initial_state, shards, training
            )
        return self._copyValues(NextTokenModel(final_state, self.vectors))


class NextTokenModel(ml.Model, _NextTokenParams, MLReadable, MLWritable):
    """Model that transforms blocks into examples, each with a `predicted` vector and a `loss`.

    It is saved with its word vectors, in a directory that `read_model` can also load.
    """

    def __init__(self, state: TrainingState, vectors: WordVectors):
        super().__init__()
        self.state, self.vectors = state, vectors

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scored = predict_next_vectors(
            dataset, self.vectors, self.state.model, self._windowing()
        )
        return scored.withColumn("loss", mean_squared_error("predicted", "actual"))

    def write(self) -> MLWriter:
        return _NextTokenModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _NextTokenModelReader()


class _NextTokenModelWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        with Store(self.sparkSession, path).commit() as commit:
            commit.replace(_VECTORS_TABLE, self.instance.vectors.table)
            add_model(commit, self.instance.state)


class _NextTokenModelReader(MLReader):
    def load(self, path: str) -> NextTokenModel:
        spark = self.sparkSession
        state = read_model(spark, path)
        metadata = DefaultParamsReader.loadMetadata(path, spark)
        vectors = WordVectors(
            Store(spark, path).read(_VECTORS_TABLE), state.model.network.dims
        )
        model = NextTokenModel(state, vectors)._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(model, metadata)
        return model
