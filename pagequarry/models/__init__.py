"""The functions that run inside tasks: extractors, embedders, generators and tokenizers.

Each is a picklable callable. The defaults are small lexical stand-ins that need no weights and always give the same
output; they exercise the data flow, and are neither semantic search nor a language model. The adapters for real
models import their libraries on the worker, when first called.
"""
