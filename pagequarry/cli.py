"""Command-line interface: ``python -m pagequarry JOB LOCATION... [options]``.

Every batch and streaming job is a subcommand whose arguments and help text come from its signature and docstring.
"""

import argparse
import inspect
import json
import logging
import pkgutil
import typing
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from pagequarry.models.naming import STUB_MODEL_NAME, resolve_model
from pagequarry.operators.chunking import Chunking
from pagequarry.operators.embedding import ERROR_POLICIES, Embedding
from pagequarry.operators.generation import Generation
from pagequarry.operators.ingestion import Ingestion
from pagequarry.plans import (
    approximate,
    index,
    ingest,
    keywords,
    quickstart,
    relevance,
    serving,
    store,
)
from pagequarry.runtime import build_session
from pagequarry.sources.index import adopt_index
from pagequarry.sources.publishing import Published, Replace
from pagequarry.streaming import indexing, monitoring
from pagequarry.streaming import serving as live
from pagequarry.streaming.running import Pace


def run_query(spark: SparkSession, name: str, folder: str, output: str) -> Published:
    """Run a ``pagequarry.queries`` query (e.g. logs.source_usage) on a folder of tables and publish it as ``result``."""
    query = pkgutil.resolve_name(f"pagequarry.queries.{name}")
    return Published.open(spark, output).publish(result=Replace(query(spark, folder)))


JOBS = (
    store.adopt_store,
    store.bulk_load_folder,
    store.apply_uploads,
    ingest.extract_pages,
    ingest.ingest_documents,
    ingest.ingest_pages,
    ingest.ingest_uploads,
    ingest.embed_texts,
    ingest.reuse_embeddings,
    adopt_index,
    index.build_index,
    index.append_index,
    index.append_vectors,
    index.replace_documents,
    index.prune_index,
    index.compact_index,
    index.migrate_chunk_ids,
    index.index_documents,
    index.sync_folder_index,
    index.index_uploads,
    index.switch_embedder,
    serving.parse_requests,
    serving.embed_requests,
    serving.search_requests,
    serving.generate_requests,
    serving.answer_requests,
    serving.render_search_responses,
    serving.search_questions,
    serving.answer_questions,
    serving.refresh_answers,
    serving.answer_texts,
    quickstart.files_to_answers,
    approximate.train_index_cells,
    approximate.approximate_search,
    approximate.neighbour_graph,
    approximate.compress_index,
    approximate.compressed_search,
    approximate.reduce_dimensions,
    approximate.reduced_search,
    keywords.index_terms,
    keywords.keyword_search,
    keywords.hybrid_search,
    relevance.calibrate_scores,
    relevance.train_reranker,
    relevance.reranked_search,
    indexing.stream_uploads,
    indexing.stream_ingest,
    indexing.stream_reindex_uploads,
    indexing.stream_index_append,
    live.stream_search,
    live.stream_answers,
    live.stream_serve_requests,
    live.stream_standing_questions,
    monitoring.stream_request_counts,
    monitoring.stream_request_outcomes,
    run_query,
)

# Each function below adds the options for one config class and returns a builder that creates it from the parsed args.
ArgumentBuilder = Callable[[argparse.Namespace], object]


def _embedding(command: argparse.ArgumentParser) -> ArgumentBuilder:
    command.add_argument(
        "--embedder",
        default=STUB_MODEL_NAME,
        help="sentence-transformers[:MODEL] or onnx:FOLDER",
    )
    command.add_argument(
        "--embedder-name",
        help="what an index records for this model, if not the default",
    )
    command.add_argument("--dimension", type=int, default=Embedding.dimension)
    command.add_argument(
        "--embed-batch", type=int, default=Embedding.batch_size, help="texts per call"
    )
    command.add_argument(
        "--on-error", choices=ERROR_POLICIES, default=Embedding.on_error
    )
    return lambda args: Embedding(
        resolve_model("embedder", args.embedder),
        args.dimension,
        args.embed_batch,
        args.on_error,
        args.embedder_name,
    )


def _ingestion(command: argparse.ArgumentParser) -> ArgumentBuilder:
    command.add_argument(
        "--extractor", default="pdf", help=f"pdf, pdf-or-text or {STUB_MODEL_NAME}"
    )
    command.add_argument(
        "--chunk-size", type=int, default=Chunking.size, help="words per chunk"
    )
    command.add_argument(
        "--overlap",
        type=int,
        default=Chunking.overlap,
        help="words that neighbours share",
    )
    build_embedding = _embedding(command)
    return lambda args: Ingestion(
        resolve_model("extractor", args.extractor),
        Chunking(args.chunk_size, args.overlap),
        build_embedding(args),
    )


def _generation(command: argparse.ArgumentParser) -> ArgumentBuilder:
    command.add_argument(
        "--generator", default=STUB_MODEL_NAME, help="transformers[:MODEL]"
    )
    command.add_argument("--instruction", default=Generation.instruction)
    command.add_argument(
        "--max-new-tokens", type=int, default=Generation.max_new_tokens
    )
    command.add_argument(
        "--generate-batch",
        type=int,
        default=Generation.batch_size,
        help="prompts per call",
    )
    return lambda args: Generation(
        resolve_model("generator", args.generator),
        args.instruction,
        args.max_new_tokens,
        args.generate_batch,
    )


def _pace(command: argparse.ArgumentParser) -> ArgumentBuilder:
    command.add_argument(
        "--interval",
        help="such as '1 minute'; without it, the stream ends when it has caught up",
    )
    command.add_argument("--files-per-batch", type=int)
    return lambda args: Pace(args.interval, args.files_per_batch)


_CONFIG_OPTION_HANDLERS = {
    Embedding: _embedding,
    Ingestion: _ingestion,
    Generation: _generation,
    Pace: _pace,
}


def _add_parameter(
    command: argparse.ArgumentParser, parameter: inspect.Parameter
) -> ArgumentBuilder:
    if parameter.annotation in _CONFIG_OPTION_HANDLERS:
        return _CONFIG_OPTION_HANDLERS[parameter.annotation](command)
    # For a union such as ``int | None``, use its first member as the argument type.
    arg_type = (typing.get_args(parameter.annotation) or [parameter.annotation])[0]
    option = "--" + parameter.name.replace("_", "-")
    if parameter.default is parameter.empty:
        command.add_argument(parameter.name)
    elif arg_type is bool:
        command.add_argument(option, action="store_true")
    else:
        command.add_argument(option, type=arg_type, default=parameter.default)
    return lambda args: getattr(args, parameter.name)


def build_parser(
    jobs: Sequence[Callable] = JOBS,
    name: str = "pagequarry",
    description: str = "Document search and question answering on Spark.",
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and an argument or option for each parameter after the session."""
    parser = argparse.ArgumentParser(prog=name, description=description)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in jobs:
        doc = inspect.getdoc(job).replace("``", "")
        command = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=doc.partition("\n")[0], description=doc
        )
        _, *parameters = inspect.signature(job).parameters.values()
        command.set_defaults(
            job=job,
            builders={
                param.name: _add_parameter(command, param) for param in parameters
            },
        )
    return parser


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> None:
    """Run one job. For a batch job, print the published version as one line of JSON."""
    args = (parser or build_parser()).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("pagequarry").setLevel(logging.INFO)
    job_kwargs = {name: build(args) for name, build in args.builders.items()}
    result = args.job(build_session(f"pagequarry {args.job.__name__}"), **job_kwargs)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    else:
        tables = {
            name: {
                "folders": result.folders(name),
                "without": result.tables[name].retired,
            }
            for name in result.tables
        }
        print(
            json.dumps(
                {
                    "location": result.location,
                    "version": result.version,
                    "notes": result.notes,
                    "tables": tables,
                }
            )
        )
