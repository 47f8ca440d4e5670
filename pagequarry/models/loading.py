"""Lazy model loading, cached once per Python worker."""

import hashlib
from collections.abc import Callable

from pyspark import cloudpickle

_model_cache: dict[bytes, Callable] = {}


class LazyWorkerModel:
    """Lazy proxy for the callable returned by ``loader(*args)``.

    Only the loader and its arguments are serialized with each task. A worker loads the model on the first call and
    caches it for all later tasks and jobs that use the same loader and arguments.
    """

    def __init__(self, loader: Callable[..., Callable], *args, name: str | None = None):
        self._load, self._arguments = loader, args
        self.name = name or ":".join(
            [loader.__module__, loader.__qualname__, *map(str, args)]
        )
        self._recipe = hashlib.sha256(cloudpickle.dumps((loader, args))).digest()

    def __call__(self, *inputs):
        if self._recipe not in _model_cache:
            try:
                _model_cache[self._recipe] = self._load(*self._arguments)
            except Exception as error:
                raise ModelUnavailable(
                    f"the model could not be loaded: {error}"
                ) from error
        return _model_cache[self._recipe](*inputs)


class ModelUnavailable(RuntimeError):
    """Raised when a model cannot be loaded on a worker, e.g. because its library or weights are missing."""


# Errors caused by the worker rather than the input. They fail the task even in jobs that tolerate bad files or texts.
WORKER_ERRORS = (ModelUnavailable, ImportError, MemoryError)
