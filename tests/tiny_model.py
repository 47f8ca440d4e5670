"""A minimal ONNX sentence embedding model for tests that maps each token to a fixed random vector."""

from pathlib import Path

import numpy as np
from tokenizers import Tokenizer, models, pre_tokenizers, processors

from pagequarry.schemas import DIMENSION

_FLOAT, _INT64 = 1, 7


def write_tiny_model(model_dir: Path, words: list[str]) -> dict[str, np.ndarray]:
    """Write ``model.onnx`` and ``tokenizer.json``, and return each token's state."""
    tokens = ["[PAD]", "[UNK]", "[CLS]", "[SEP]", *words]
    tokenizer = Tokenizer(
        models.WordPiece(
            {token: token_id for token_id, token in enumerate(tokens)},
            unk_token="[UNK]",
        )
    )
    tokenizer.pre_tokenizer = pre_tokenizers.BertPreTokenizer()
    tokenizer.post_processor = processors.BertProcessing(("[SEP]", 3), ("[CLS]", 2))
    tokenizer.save(str(model_dir / "tokenizer.json"))

    # The graph is a single Gather node. Each tuple is (field number, value) in the ONNX protobuf schema.
    embeddings = (
        np.random.default_rng(0)
        .normal(size=(len(tokens), DIMENSION))
        .astype(np.float32)
    )
    weights = _encode_message(
        (1, len(tokens)),
        (1, DIMENSION),
        (2, _FLOAT),
        (8, b"weights"),
        (9, embeddings.tobytes()),
    )
    gather_node = _encode_message(
        (1, b"weights"), (1, b"input_ids"), (2, b"states"), (4, b"Gather")
    )
    io_fields = (11, _encode_tensor_info(b"input_ids", _INT64)), (
        12,
        _encode_tensor_info(b"states", _FLOAT),
    )
    graph = _encode_message((1, gather_node), (2, b"tiny"), (5, weights), *io_fields)
    (model_dir / "model.onnx").write_bytes(
        _encode_message((1, 8), (7, graph), (8, _encode_message((2, 13))))
    )
    return dict(zip(tokens, embeddings))


def _encode_tensor_info(name: bytes, elem_type: int) -> bytes:
    return _encode_message(
        (1, name), (2, _encode_message((1, _encode_message((1, elem_type)))))
    )


def _encode_message(*fields: tuple[int, int | bytes]) -> bytes:
    encoded = b""
    for field_number, value in fields:
        if isinstance(value, int):
            encoded += _encode_varint(field_number << 3) + _encode_varint(value)
        else:
            encoded += (
                _encode_varint(field_number << 3 | 2)
                + _encode_varint(len(value))
                + value
            )
    return encoded


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )
