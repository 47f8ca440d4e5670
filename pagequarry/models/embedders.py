"""Embedders convert a list of texts into a matrix with one row per text."""

import hashlib
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pagequarry.models.loading import LazyWorkerModel
from pagequarry.schemas import DIMENSION

Embedder = Callable[[list[str]], np.ndarray]

# The pretrained model that the jobs are sized for, and its maximum sequence length in tokens.
SENTENCE_MODEL = "all-MiniLM-L6-v2"
SENTENCE_MODEL_MAX_TOKENS = 256
STUB_EMBEDDER = "stand_in"
_INFERENCE_BATCH_SIZE = 32


def embedder_name(model: Embedder) -> str:
    """Return the name that identifies this embedder in an index. The name is stable across runs."""
    if isinstance(model, partial):
        return embedder_name(model.func) + repr(
            [*model.args, *sorted(model.keywords.items())]
        )
    if model is hashing_embedder:
        return STUB_EMBEDDER
    func_or_class = model if hasattr(model, "__qualname__") else type(model)
    return (
        getattr(model, "name", None)
        or f"{func_or_class.__module__}:{func_or_class.__qualname__}"
    )


def hashing_embedder(texts: list[str], dimension: int = DIMENSION) -> np.ndarray:
    """Stub embedder: apply signed feature hashing (Weinberger et al., 2009) to distinct words and L2-normalize."""
    # Arrow splits on the same characters as functions.text, but emits empty tokens for leading or trailing whitespace.
    tokens = pc.utf8_split_whitespace(pa.array(texts, pa.large_string()))
    words = tokens.flatten().dictionary_encode()
    vocabulary = words.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    digests = b"".join(
        [hashlib.md5(word, usedforsecurity=False).digest() for word in vocabulary]
    )
    word_hashes = np.frombuffer(digests, ">u4")[::4].astype(np.int64)

    row_word_keys = np.sort(
        tokens.value_parent_indices().to_numpy() * len(vocabulary)
        + words.indices.to_numpy()
    )
    rows, word_ids = np.divmod(
        row_word_keys[np.diff(row_word_keys, prepend=-1) > 0], len(vocabulary)
    )
    is_word = (vocabulary != b"")[word_ids]
    rows = rows[is_word]
    hashes = word_hashes[word_ids[is_word]]

    embeddings = np.zeros((len(texts), dimension))
    np.add.at(
        embeddings.ravel(),
        rows * dimension + hashes % dimension,
        np.where(hashes >= 2**31, -1.0, 1.0),
    )
    # Components are integers, so only the zero vector has a norm below 1. Clamping the norm leaves it unchanged.
    embeddings /= np.maximum(np.sqrt(np.vecdot(embeddings, embeddings)), 1)[:, None]
    return embeddings.astype(np.float32)


def sentence_embedder(model: str = SENTENCE_MODEL, device: str = "cpu") -> Embedder:
    """Create an embedder from a sentence-transformers model name or directory."""
    return LazyWorkerModel(
        _load_sentence_model, model, device, name=f"sentence-transformers:{model}"
    )


def onnx_embedder(folder: str, max_tokens: int = SENTENCE_MODEL_MAX_TOKENS) -> Embedder:
    """A sentence model exported as ``model.onnx`` and ``tokenizer.json``: mean of token states, at unit length."""
    return LazyWorkerModel(_load_onnx_model, folder, max_tokens, name=f"onnx:{folder}")


def _load_sentence_model(model: str, device: str) -> Embedder:
    from sentence_transformers import SentenceTransformer

    return SentenceTransformer(model, device=device).encode


def _load_onnx_model(folder: str, max_tokens: int) -> Embedder:
    import onnxruntime
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(f"{folder}/tokenizer.json")
    tokenizer.enable_truncation(max_tokens)
    tokenizer.enable_padding()
    # Use a single thread because Spark already runs one worker per core.
    options = onnxruntime.SessionOptions()
    options.intra_op_num_threads = 1
    session = onnxruntime.InferenceSession(
        f"{folder}/model.onnx", options, providers=["CPUExecutionProvider"]
    )
    input_attrs = {
        "input_ids": "ids",
        "attention_mask": "attention_mask",
        "token_type_ids": "type_ids",
    }

    def embed_batch(texts: list[str]) -> np.ndarray:
        encodings = tokenizer.encode_batch(texts)
        inputs = {
            name: np.array(
                [getattr(encoding, attr) for encoding in encodings], np.int64
            )
            for name, attr in input_attrs.items()
        }
        hidden_states = session.run(
            None,
            {
                model_input.name: inputs[model_input.name]
                for model_input in session.get_inputs()
            },
        )[0]
        pooled = np.einsum(
            "btd,bt->bd",
            hidden_states,
            inputs["attention_mask"].astype(hidden_states.dtype),
        )
        return pooled / np.maximum(np.linalg.norm(pooled, axis=1, keepdims=True), 1e-12)

    def embed(texts: list[str]) -> np.ndarray:
        # Batch texts of similar length together to minimize padding.
        order = np.argsort([len(text) for text in texts])
        batches = np.split(
            order, range(_INFERENCE_BATCH_SIZE, len(texts), _INFERENCE_BATCH_SIZE)
        )
        return np.concatenate(
            [embed_batch([texts[i] for i in batch]) for batch in batches]
        )[np.argsort(order)]

    return embed
