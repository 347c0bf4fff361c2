"""Save and load fitted models.

A model is stored as a single-row table containing its metadata as JSON and its arrays in NumPy's npz format.
Nothing is pickled, so loading a model never executes stored code.
"""

import io
import json
from collections.abc import Mapping
from dataclasses import asdict, fields, is_dataclass
from typing import Any, NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from blotter.models.classifier import AdditiveClassifier, Classifier
from blotter.models.encoding import Encoder
from blotter.models.network import Network
from blotter.models.trees.boosting import BoostedTrees
from blotter.models.trees.forest import Forest
from blotter.operators.bounded import create_local_df
from blotter.sources.tables import read_table, list_snapshots, write_table

_MODEL_CLASSES = {
    cls.__name__: cls for cls in (AdditiveClassifier, BoostedTrees, Forest, Network)
}


class SavedModel(NamedTuple):
    model: Classifier
    notes: dict[str, Any]


def save_encoder(spark: SparkSession, encoder: Encoder, path: str) -> None:
    write_table(
        create_local_df(spark, [(json.dumps(asdict(encoder)),)], "description string"),
        path,
    )


def load_encoder(spark: SparkSession, path: str) -> Encoder:
    row = read_table(spark, path, advice="Fit the preprocessing first.").first()
    return Encoder.from_dict(json.loads(row.description))


def save_model(
    spark: SparkSession,
    model: Classifier,
    path: str,
    notes: Mapping[str, Any] | None = None,
) -> None:
    """Save a model with its encoder, class order and optional JSON-serialisable `notes`."""
    model = model.standalone()
    metadata = {}
    arrays = {}
    for field in fields(model):
        value = getattr(model, field.name)
        if field.type is np.ndarray:
            arrays[field.name] = value
        elif field.type is DataFrame:
            # Record the exact snapshot, so a failure between the two writes cannot mix data from two models.
            write_table(value, f"{path}/{field.name}")
            metadata[field.name] = list_snapshots(spark, f"{path}/{field.name}")[
                -1
            ].rpartition("/")[2]
        else:
            metadata[field.name] = asdict(value) if is_dataclass(value) else value
    buffer = io.BytesIO()
    np.savez_compressed(buffer, **arrays)
    row = (
        type(model).__name__,
        json.dumps(metadata),
        buffer.getvalue(),
        json.dumps(notes or {}),
    )
    write_table(
        create_local_df(
            spark, [row], "kind string, description string, arrays binary, notes string"
        ),
        path,
    )


def load_model(spark: SparkSession, path: str) -> SavedModel:
    """Load a model and its notes. No training data is needed."""
    row = read_table(spark, path, advice="Train and save the model first.").first()
    model_cls = _MODEL_CLASSES[row.kind]
    kwargs = json.loads(row.description) | dict(np.load(io.BytesIO(row.arrays)))
    for field in fields(model_cls):
        if field.type is Encoder:
            kwargs[field.name] = Encoder.from_dict(kwargs[field.name])
        elif field.type is DataFrame:
            kwargs[field.name] = spark.read.parquet(
                f"{path}/{field.name}/{kwargs[field.name]}"
            )
        elif is_dataclass(field.type):
            kwargs[field.name] = field.type(**kwargs[field.name])
    return SavedModel(model_cls(**kwargs), json.loads(row.notes))
