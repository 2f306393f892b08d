"""Base classes and shared helpers for learners and fitted models."""

from __future__ import annotations

import dataclasses
import json
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from typing import ClassVar, Self

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import pandas_udf, struct, when

from assayer.functions.numeric import all_finite
from assayer.sources.filesystem import Folder
from assayer.sources.scratch import write_folder
from assayer.spec import FeatureSpec

DESCRIPTION = "model.json"
TRAINING_KEYS = "training_keys"
TRIAL_SCHEMA = "grid_index int, fold int, squared_error double, fit_seconds double"


class Model(ABC):
    """A fitted regressor."""

    kind: ClassVar[str]

    @abstractmethod
    def transform(self, rows: DataFrame, output: str = "predicted") -> DataFrame:
        """Add the prediction column, which is null for rows with any null or non-finite feature."""

    @abstractmethod
    def write(self, spark: SparkSession, path: str) -> dict:
        """Write the model's tables under ``path`` and return the metadata that ``read`` needs."""

    @classmethod
    @abstractmethod
    def read(cls, spark: SparkSession, path: str, metadata: dict) -> Self:
        """Load the model that ``write`` saved at ``path``."""

    def save(
        self, spark: SparkSession, path: str, training_keys: DataFrame | None = None
    ) -> None:
        """Save the model to a new path, optionally with the keys of its training rows.

        The metadata file is written last, so a partially written model cannot be loaded.
        """
        if training_keys is not None:
            write_folder(training_keys, f"{path}/{TRAINING_KEYS}")
        metadata = {"kind": self.kind, **self.write(spark, path)}
        Folder(spark, path).write(DESCRIPTION, json.dumps(metadata))


class Learner(ABC):
    """A regression estimator and its hyperparameters. Input rows must have an integer key and no missing values."""

    @abstractmethod
    def fit(self, rows: DataFrame, spec: FeatureSpec) -> Model:
        """Fit a model that predicts the label from the features."""

    @classmethod
    @abstractmethod
    def held_out_errors(
        cls,
        candidates: Sequence[Self],
        rows: DataFrame,
        spec: FeatureSpec,
        num_folds: int,
    ) -> DataFrame:
        """Cross-validate the candidates, returning summed squared error and fit time per fold as ``TRIAL_SCHEMA``."""

    def varied(self, **overrides: object) -> Self:
        return dataclasses.replace(self, **overrides)

    def settings(self) -> dict[str, object]:
        return dataclasses.asdict(self)


def vectorised_predict(
    predict_fn: Callable[[np.ndarray], np.ndarray], features: Sequence[str]
) -> Column:
    """Apply ``predict_fn`` to the feature matrix of each Arrow batch through a pandas UDF, without a shuffle."""

    @pandas_udf("double")
    def predict_batch(batch: pd.DataFrame) -> pd.Series:
        return pd.Series(
            predict_fn(np.nan_to_num(batch.to_numpy(float), posinf=0, neginf=0))
        )

    return when(all_finite(features), predict_batch(struct(*features)))
