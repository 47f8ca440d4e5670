"""Resolve models by name, as given on the command line or in the Spark session config.

A name is a kind from the registry below, followed by ``:argument`` if the kind takes one, e.g. ``onnx:/models/mini``.
Use ``python:package.module:attribute`` to refer to a custom callable.
"""

import pkgutil
from collections.abc import Callable

from pyspark.sql import SparkSession

from pagequarry.models import embedders, extractors, generators, tokenizers

STUB_MODEL_NAME = "stand-in"

_MODEL_REGISTRY: dict[str, dict[str, Callable[..., Callable]]] = {
    "extractor": {
        STUB_MODEL_NAME: lambda: extractors.form_feed_pages,
        "pdf": lambda: extractors.pdf_pages,
        "pdf-or-text": lambda: extractors.pdf_or_text_pages,
    },
    "embedder": {
        STUB_MODEL_NAME: lambda: embedders.hashing_embedder,
        "sentence-transformers": embedders.sentence_embedder,
        "onnx": embedders.onnx_embedder,
    },
    "generator": {
        STUB_MODEL_NAME: lambda: generators.first_context_generator,
        "transformers": generators.language_model,
    },
    "tokenizer": {
        STUB_MODEL_NAME: lambda: tokenizers.four_letter_pieces,
        "file": tokenizers.model_tokenizer,
    },
}


def resolve_model(role: str, name: str) -> Callable:
    """Return the extractor, embedder, generator or tokenizer with the given name."""
    kind, _, argument = name.partition(":")
    factories = _MODEL_REGISTRY[role] | {"python": pkgutil.resolve_name}
    if kind not in factories:
        raise ValueError(
            f"unknown {role} {name!r}; the kinds are {', '.join(factories)}"
        )
    return factories[kind](argument) if argument else factories[kind]()


def resolve_session_model(
    spark: SparkSession, role: str, default: str = STUB_MODEL_NAME
) -> tuple[str, Callable]:
    """Return the model name configured in ``spark.pagequarry.<role>`` and the model it resolves to."""
    name = spark.conf.get(f"spark.pagequarry.{role}", default)
    return name, resolve_model(role, name)
