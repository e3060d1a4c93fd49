"""Save and load fitted models on shared storage so they can be reused across corpora."""

from __future__ import annotations

import base64
import json
from typing import TypeVar

import numpy as np
from pyspark.sql import SparkSession

from curbside.storage import Folder

Model = TypeVar("Model")


def save_model(spark: SparkSession, model: object, path: str) -> None:
    """Save a toxicity model, language model or span tagger. ``path`` must not already hold a model of that class."""
    Folder(spark, path).publish_text(
        f"{type(model).__name__}.json", json.dumps(vars(model), default=_from_array)
    )


def load_model(spark: SparkSession, model_cls: type[Model], path: str) -> Model:
    """Load the model of the given class from a directory."""
    return model_cls(
        **json.loads(
            Folder(spark, path).read_text(f"{model_cls.__name__}.json"),
            object_hook=_to_array,
        )
    )


def _from_array(array: np.ndarray) -> dict:
    return {
        "dtype": array.dtype.str,
        "shape": array.shape,
        "bytes": base64.b64encode(array.tobytes()).decode(),
    }


def _to_array(stored: dict) -> np.ndarray | dict:
    if "dtype" not in stored:
        return stored
    return np.frombuffer(base64.b64decode(stored["bytes"]), stored["dtype"]).reshape(
        stored["shape"]
    )
