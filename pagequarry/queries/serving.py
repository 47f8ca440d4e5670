"""Batch serving queries for logged API requests and question tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagequarry.models.naming import resolve_session_model
from pagequarry.operators import serving
from pagequarry.operators.generation import Generation
from pagequarry.operators.requests import (
    DEFAULT_ANSWER_TOP_K,
    filter_accepted,
    validate_questions,
    valid_questions,
)
from pagequarry.operators.search import build_text_index
from pagequarry.plans import quickstart
from pagequarry.plans import serving as jobs
from pagequarry.plans.index import replace_documents
from pagequarry.plans.store import adopt_store
from pagequarry.queries.folder import Folder
from pagequarry.queries.store import DROP_FOLDER
from pagequarry.runtime import run_concurrently
from pagequarry.schemas import (
    API_REQUESTS,
    DROP_FILES,
    EMBEDDED_CHUNKS,
    INDEX_METADATA,
    QUESTION_TEXTS,
    QUESTIONS,
    STORED_FILES,
)


def parse_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each logged request, applying defaults and marking invalid requests as rejected."""
    tables = Folder(spark, folder)
    return jobs.parse_requests(spark, tables.path(API_REQUESTS), tables.output()).read(
        "parsed_requests"
    )


def embed_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Return one embedding per text in each /embed request."""
    tables = Folder(spark, folder)
    return jobs.embed_requests(spark, tables.path(API_REQUESTS), tables.output()).read(
        "embeddings"
    )


def search_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Return ranked passages for each /search request, embedding questions and chunks with the same model."""
    tables = Folder(spark, folder)
    return jobs.search_requests(
        spark, tables.path(API_REQUESTS), folder, tables.output(), reembed=True
    ).read("results")


def generate_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Return the prompt and answer for each /generate request."""
    tables = Folder(spark, folder)
    return jobs.generate_requests(
        spark, tables.path(API_REQUESTS), tables.output()
    ).read("answers")


def answer_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Return the prompt and answer for each /answer request, using the nearest passages as context."""
    tables = Folder(spark, folder)
    published = jobs.answer_requests(
        spark, tables.path(API_REQUESTS), folder, tables.output(), reembed=True
    )
    return published.read("answers").drop("sources")


def search_questions(spark: SparkSession, folder: str) -> DataFrame:
    """Return ranked passages for each embedded question, using the stored index vectors."""
    tables = Folder(spark, folder)
    return jobs.search_questions(
        spark, tables.path(QUESTIONS), folder, tables.output()
    ).read("results")


def answer_questions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the prompt and answer for each embedded question, including those with no search results."""
    tables = Folder(spark, folder)
    return jobs.answer_questions(
        spark, tables.path(QUESTIONS), folder, tables.output()
    ).read("answers")


def refresh_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Replace indexed documents with the staged batch, then refresh the saved answers and flag regenerated ones."""
    tables = Folder(spark, folder)
    saved_answers, index = run_concurrently(
        spark,
        lambda: jobs.answer_questions(
            spark, tables.path(QUESTIONS), folder, tables.output()
        ),
        lambda: replace_documents(
            spark, tables.path(EMBEDDED_CHUNKS), tables.writable_index()
        ),
    )
    published = jobs.refresh_answers(
        spark, tables.path(QUESTIONS), index.location, saved_answers.location
    )
    replaced_answers = published.read("replaced_answers").withColumnRenamed(
        "answer", "replaced"
    )
    return (
        published.read("answers")
        .join(replaced_answers, "query_id", "left")
        .selectExpr(
            "query_id",
            "replaced is not null as regenerated",
            "n_contexts",
            "prompt",
            "answer",
            "coalesce(replaced, answer) as previous_answer",
        )
    )


def answer_with_language_model(spark: SparkSession, folder: str) -> DataFrame:
    """Answer each embedded question with the model configured in ``spark.pagequarry.generator``.

    This package ships no model weights, so the stub model is used if the setting is absent.
    The ``model`` column records which model was used.
    """
    tables, (model_name, model) = Folder(spark, folder), resolve_session_model(
        spark, "generator"
    )
    config = Generation(model, batch_size=8)
    published = jobs.answer_questions(
        spark, tables.path(QUESTIONS), folder, tables.output(), generation=config
    )
    return published.read("answers").select(
        "query_id", "n_contexts", F.lit(model_name).alias("model"), "answer"
    )


def search_question_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return ranked passages for each question text, embedding questions and chunks with the same model."""
    tables = Folder(spark, folder)
    questions = valid_questions(tables.read(QUESTION_TEXTS), None)
    return serving.retrieve_passages(
        questions, "query_id", build_text_index(tables.read(INDEX_METADATA))
    )


def answer_question_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sources, prompt and answer for each question text."""
    tables = Folder(spark, folder)
    questions = filter_accepted(
        validate_questions(tables.read(QUESTION_TEXTS), DEFAULT_ANSWER_TOP_K, None)
    )
    return serving.retrieve_and_answer(
        questions, "query_id", build_text_index(tables.read(INDEX_METADATA))
    )


def files_to_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Load the drop folder, ingest the store, build the index and answer every question."""
    tables = Folder(spark, folder)
    workspace = tables.output()
    adopt_store(spark, tables.path(STORED_FILES), f"{workspace}/store")
    published = quickstart.files_to_answers(
        spark,
        DROP_FOLDER,
        tables.path(QUESTIONS),
        workspace,
        "first",
        files=tables.path(DROP_FILES),
    )
    return published.read("answers").drop("n_contexts")
