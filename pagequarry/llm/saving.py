"""Keeping fitted models and indexes, so that one application fits them and others apply them."""

import io
from dataclasses import fields, is_dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from pagequarry.llm.adaptive_scan import RotatedIndex
from pagequarry.llm.katz import KatzModel, Layout
from pagequarry.llm.language_id import LanguageModel
from pagequarry.llm.va_file import VaFile
from pagequarry.sources.publishing import Published, Replace, TableError

Model = LanguageModel | KatzModel | VaFile | RotatedIndex

_MODEL_CLASSES = {
    kind.__name__: kind
    for kind in (LanguageModel, KatzModel, Layout, VaFile, RotatedIndex)
}


def save_model(spark: SparkSession, model: Model, location: str) -> Published:
    """Publish a model in one step, in place of the one at ``location``.

    What grows with the data is written by tasks, as Parquet tables. Its bounded arrays go into the table ``arrays``.
    Nothing is pickled, so loading a model runs no code of its maker.
    """
    tables, arrays = {}, {}

    def describe(value: object, name: str) -> dict:
        if isinstance(value, DataFrame):
            tables[name] = Replace(value)
            return {"table": name}
        if isinstance(value, np.ndarray):
            np.save(content := io.BytesIO(), value, allow_pickle=False)
            arrays[name] = content.getvalue()
            return {"array": name}
        if isinstance(value, Broadcast):
            return {"broadcast": describe(value.value, name)}
        if is_dataclass(value):
            parts = {
                part.name: describe(getattr(value, part.name), part.name)
                for part in fields(value)
            }
            return {"kind": type(value).__name__, "parts": parts}
        return {"value": value}

    notes = {"model": describe(model, "model")}
    contents = spark.createDataFrame(
        pa.table({"name": list(arrays), "content": list(arrays.values())})
    )
    return (
        Published.open(spark, location)
        .cleared()
        .publish(notes, arrays=Replace(contents), **tables)
    )


def load_model(spark: SparkSession, location: str, *kinds: type) -> Model:
    """The model at ``location``; its tables are read where they lie. Raises ``TableError`` if not of ``kinds``."""
    saved = Published.open(spark, location)
    names = [kind.__name__ for kind in kinds]
    if saved.notes.get("model", {}).get("kind") not in names:
        raise TableError(f"no {' or '.join(names)} is published at {location}")
    arrays = dict(saved.read("arrays").collect())

    def restore(description: dict) -> object:
        match description:
            case {"table": name}:
                return saved.read(name)
            case {"array": name}:
                return np.load(io.BytesIO(arrays[name]), allow_pickle=False)
            case {"broadcast": inner}:
                return spark.sparkContext.broadcast(restore(inner))
            case {"kind": kind, "parts": parts}:
                return _MODEL_CLASSES[kind](
                    **{name: restore(part) for name, part in parts.items()}
                )
            case {"value": list(items)}:
                return tuple(items)
        return description["value"]

    return restore(saved.notes["model"])
