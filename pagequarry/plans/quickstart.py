"""End-to-end pipeline from a folder of files to generated answers."""

from collections.abc import Callable

from pyspark.sql import SparkSession

from pagequarry.operators.generation import Generation
from pagequarry.operators.ingestion import Ingestion
from pagequarry.plans.index import build_index
from pagequarry.plans.ingest import ingest_documents
from pagequarry.plans.serving import answer_texts
from pagequarry.plans.store import bulk_load_folder
from pagequarry.sources.publishing import Published
from pagequarry.sources.tables import Input


def files_to_answers(
    spark: SparkSession,
    folder: str,
    questions: Input,
    workspace: str,
    run_id: str,
    *,
    files: Input | None = None,
    ingestion: Ingestion = Ingestion(),
    generation: Generation = Generation(),
) -> Published:
    """Load a folder into the store, ingest the store, build the index and answer every question.

    The stages publish to ``store``, ``chunks``, ``index`` and ``answers`` in the workspace, each reading the previous
    stage's output. Every output is tagged with ``run_id``: reusing an id resumes after the last completed stage, and a
    new id reruns all stages.
    """
    store, chunks, index, answers = (
        f"{workspace}/{name}" for name in ("store", "chunks", "index", "answers")
    )

    def run_stage(
        job: Callable[..., Published], *locations: Input, **options
    ) -> Published:
        published = Published.open(spark, locations[-1])
        return (
            published
            if published.notes.get("run_id") == run_id
            else job(spark, *locations, run_id=run_id, **options)
        )

    run_stage(bulk_load_folder, folder, store, files=files)
    run_stage(ingest_documents, store, chunks, ingestion=ingestion)
    run_stage(build_index, chunks, index, dimension=ingestion.embedding.dimension)
    return run_stage(
        answer_texts,
        questions,
        index,
        answers,
        embedding=ingestion.embedding,
        generation=generation,
    )
