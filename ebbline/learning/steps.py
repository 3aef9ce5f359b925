"""Base classes that turn plain dataclasses into persistable `pyspark.ml` stages."""

import dataclasses
import importlib
import io
import json
from typing import Any

import numpy as np
from pyspark.ml import Estimator, Model
from pyspark.ml.util import MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ebbline.session import map_concurrently
from ebbline.sources import files

# `pyspark.ml` reads a saved stage's class from this path, so using it lets steps work in a Pipeline.
_METADATA_FILE = "metadata/part-00000"
_ARRAYS_FILE = "arrays.npz"


class Step(Estimator):
    """An estimator whose parameters are its dataclass fields."""

    def __post_init__(self) -> None:
        super().__init__()


class FittedStep(Model, MLReadable, MLWritable):
    """A model whose dataclass fields are JSON values, arrays, DataFrames, steps or MLlib models."""

    def __post_init__(self) -> None:
        super().__init__()

    def write(self) -> MLWriter:
        return _StepWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _StepReader(cls)


def is_saved(spark: SparkSession, path: str) -> bool:
    """Return whether `path` contains a fully saved step."""
    return files.exists(spark, f"{path}/{_METADATA_FILE}")


class _StepWriter(MLWriter):
    """Writes the metadata last, so an interrupted save is not mistaken for a complete model."""

    def __init__(self, step: FittedStep):
        super().__init__()
        self._step = step

    def saveImpl(self, path: str) -> None:
        spark = self.sparkSession
        if files.exists(spark, path):
            raise FileExistsError(
                f"{path} exists; use write().overwrite() to replace it."
            )
        submodels: list[MLWritable] = []
        arrays: list[np.ndarray] = []
        tables: list[DataFrame] = []

        def serialize(value: MLWritable | np.ndarray | DataFrame) -> dict[str, Any]:
            if isinstance(value, np.ndarray):
                arrays.append(value)
                return {"__array__": len(arrays) - 1}
            if isinstance(value, DataFrame):
                tables.append(value)
                return {
                    "__table__": len(tables) - 1,
                    "schema": value.schema.jsonValue(),
                }
            if isinstance(value, FittedStep):
                fields = {
                    field.name: getattr(value, field.name)
                    for field in dataclasses.fields(value)
                }
                return {"__step__": _class_name(value), "fields": fields}
            submodels.append(value)
            return {"__part__": len(submodels) - 1}

        step_json = json.dumps(self._step, default=serialize)
        map_concurrently(
            spark,
            lambda i: submodels[i].save(f"{path}/parts/{i}"),
            range(len(submodels)),
        )
        for index, table in enumerate(tables):
            table.write.parquet(f"{path}/tables/{index}")
        if arrays:
            np.savez_compressed(archive := io.BytesIO(), *arrays)
            files.write_bytes(spark, f"{path}/{_ARRAYS_FILE}", archive.getvalue())
        metadata = {
            "class": _class_name(self._step),
            "parts": [*map(_class_name, submodels)],
            "step": step_json,
        }
        files.write_text(spark, f"{path}/{_METADATA_FILE}", json.dumps(metadata))


class _StepReader(MLReader):
    def __init__(self, expected: type[FittedStep]):
        super().__init__()
        self._expected = expected

    def load(self, path: str) -> FittedStep:
        spark = self.sparkSession
        if not is_saved(spark, path):
            raise FileNotFoundError(
                f"The folder {path} holds no saved model; train one first."
            )
        metadata = json.loads(files.read_text(spark, f"{path}/{_METADATA_FILE}"))
        if not issubclass(_resolve_model_class(metadata["class"]), self._expected):
            raise TypeError(
                f"{path} holds a {metadata['class']}, not a {self._expected.__name__}."
            )
        classes = [_resolve_model_class(name) for name in metadata["parts"]]
        submodels = map_concurrently(
            spark, lambda i: classes[i].load(f"{path}/parts/{i}"), range(len(classes))
        )

        arrays = {}
        if files.exists(spark, f"{path}/{_ARRAYS_FILE}"):
            arrays = np.load(
                io.BytesIO(files.read_bytes(spark, f"{path}/{_ARRAYS_FILE}"))
            )

        def deserialize(value: dict[str, Any]) -> Any:
            if "__array__" in value:
                return arrays[f"arr_{value['__array__']}"]
            if "__table__" in value:
                reader = spark.read.schema(StructType.fromJson(value["schema"]))
                return reader.parquet(f"{path}/tables/{value['__table__']}")
            if "__step__" in value:
                return _resolve_model_class(value["__step__"])(**value["fields"])
            return submodels[value["__part__"]] if "__part__" in value else value

        return json.loads(metadata["step"], object_hook=deserialize)


def _class_name(value: object) -> str:
    return f"{type(value).__module__}.{type(value).__name__}"


def _resolve_model_class(name: str) -> type:
    """Import a class by name. The allowlist stops saved files from importing arbitrary modules."""
    module, _, class_name = name.rpartition(".")
    if not module.startswith(("ebbline.", "pyspark.ml.")):
        raise TypeError(f"{name} is not a known kind of model.")
    return getattr(importlib.import_module(module), class_name)
