"""Individual pipeline steps, each run in isolation over a full table so its output can be inspected."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagequarry.functions import ids, paths, prompts, text
from pagequarry.functions.messages import serialize_response
from pagequarry.functions.vectors import is_finite, squared_l2
from pagequarry.operators import chunking, indexing, ranking, results, serving
from pagequarry.operators.chunking import PAGE_KEY, CHUNK_KEY, Chunking
from pagequarry.operators.embedding import with_embedding
from pagequarry.operators.hit_log import logged_hits, logged_results
from pagequarry.operators.joins import lookup_join, lookup_join_many
from pagequarry.operators.requests import ANSWER, EMBED, GENERATE, SEARCH
from pagequarry.operators.search import embed_questions
from pagequarry.queries.folder import Folder
from pagequarry.runtime import ensure_parallelism
from pagequarry.schemas import (
    DOC_PAGES,
    EMBEDDED_CHUNKS,
    HIT_LOG,
    INDEX_METADATA,
    INDEX_VECTORS,
    QUESTION_TEXTS,
    RELEVANCE_LABELS,
    STORED_FILES,
)
from pagequarry.sources.index import deduplicate_vectors
from pagequarry.sources.publishing import Published, Replace


def source_names(spark: SparkSession, folder: str) -> DataFrame:
    """Return the source name under which each stored file's chunks are indexed."""
    return (
        Folder(spark, folder)
        .read(STORED_FILES)
        .select("path", paths.source_name("path").alias("source"))
    )


def pages_with_words(spark: SparkSession, folder: str) -> DataFrame:
    """Return the pages whose text is not null, empty or whitespace-only."""
    return chunking.drop_blank_pages(_read_distinct_pages(spark, folder))


def page_words(spark: SparkSession, folder: str) -> DataFrame:
    """Split each page into an array of words."""
    return _read_distinct_pages(spark, folder).select(
        *PAGE_KEY, text.split_words("text").alias("words")
    )


def stripped_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Strip leading and trailing whitespace from each page, using the same rule as for generated answers."""
    return _read_distinct_pages(spark, folder).withColumn(
        "text", text.strip_space("text")
    )


def chunk_ordinals(spark: SparkSession, folder: str) -> DataFrame:
    """Return each chunk's index within its page, starting word offset and word count."""
    n_words = F.col("page_words")
    chunk_config = Chunking()
    word_counts = _read_distinct_pages(spark, folder).select(
        *PAGE_KEY, text.word_count("text").alias("page_words")
    )
    offsets = word_counts.select(
        "*",
        F.posexplode(chunk_config.starts(n_words)).alias("chunk_index", "first_word"),
    )
    chunk_length = F.least(n_words - F.col("first_word"), F.lit(chunk_config.size))
    return offsets.select(*CHUNK_KEY, "first_word", chunk_length.alias("n_words"))


def page_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's sliding-window texts as an array, before they are exploded into rows."""
    return page_words(spark, folder).select(
        *PAGE_KEY, Chunking().windows(F.col("words"))["content"].alias("windows")
    )


def flatten_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per window, before IDs are assigned. Pages with no windows are dropped."""
    return chunking.split_pages(_read_distinct_pages(spark, folder))


def derived_chunk_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute each indexed chunk's ID from its chunk key and content."""
    metadata = ensure_parallelism(Folder(spark, folder).read(INDEX_METADATA))
    return metadata.select(
        F.col("chunk_id").alias("stored_id"),
        ids.chunk_id(*CHUNK_KEY, "content").alias("chunk_id"),
    )


def index_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Hash each stored chunk ID to its 64-bit index key."""
    metadata = Folder(spark, folder).read(INDEX_METADATA)
    return metadata.select(
        "chunk_id", ids.id_to_int64("chunk_id").alias("chunk_int_id")
    )


def embed_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute every embedding in the staged batch, which also repairs failed embeddings."""
    chunks = indexing.select_metadata(
        scan_embedded_chunks(spark, folder)
    ).dropDuplicates(["chunk_id"])
    return with_embedding(chunks, "content")


def embed_queries(spark: SparkSession, folder: str) -> DataFrame:
    """Embed the raw text of each question."""
    questions = Folder(spark, folder).read(QUESTION_TEXTS).dropna(subset="query")
    return embed_questions(questions).select("query_id", "embedding")


def scan_embedded_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Read the staged batch, selecting its seven columns by name and validating their types."""
    return Folder(spark, folder).read(EMBEDDED_CHUNKS)


def write_embedded_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the staged batch as the embedded chunks table and read it back."""
    target = Published.open(spark, Folder(spark, folder).output())
    return target.publish(
        embedded_chunks=Replace(scan_embedded_chunks(spark, folder))
    ).read(EMBEDDED_CHUNKS.name)


def project_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Select the IDs and vectors of the staged batch without reading its text."""
    return indexing.select_vectors(scan_embedded_chunks(spark, folder))


def dimension_range(spark: SparkSession, folder: str) -> DataFrame:
    """Return the staged batch's row count and its minimum and maximum embedding dimensions."""
    return indexing.dimension_range(scan_embedded_chunks(spark, folder))


def labelled_distances(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the squared L2 distance between the question and stored chunk vectors of each labelled pair."""
    tables = Folder(spark, folder)
    vectors = deduplicate_vectors(tables.read(INDEX_VECTORS)).withColumnRenamed(
        "embedding", "stored"
    )
    pairs = tables.read(RELEVANCE_LABELS).select("query_id", "chunk_int_id").distinct()
    questions = tables.questions().select("query_id", "embedding")
    joined = lookup_join_many(
        pairs, (vectors, "chunk_int_id", "inner"), (questions, "query_id", "inner")
    )
    return joined.select(
        *pairs.columns, squared_l2("embedding", "stored").alias("score")
    )


def valid_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Return the logged hits without padding rows. Negative IDs are kept."""
    return logged_hits(Folder(spark, folder).read(HIT_LOG))


def rank_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Re-rank each request's logged hits by score, breaking ties by lowest ID and keeping the original slot."""
    log = Folder(spark, folder).read(HIT_LOG)
    scored = (
        logged_hits(log)
        .filter(is_finite("score"))
        .withColumnsRenamed({"request_id": "query_id", "rank": "slot"})
    )
    ranked = ranking.rank_hits(
        scored, ["chunk_int_id", "slot"], ranking.get_max_group_size(log, "request_id")
    )
    return ranked.selectExpr(
        "query_id as request_id", "int(rank) as rank", "slot", "chunk_int_id", "score"
    )


def top_k(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top logged hits for each accepted search, limited to the request's ``top_k``."""
    limits = (
        Folder(spark, folder).requests(SEARCH, ANSWER).select("request_id", "top_k")
    )
    return ranking.top_k(
        lookup_join(rank_hits(spark, folder), limits, "request_id")
    ).drop("slot", "top_k")


def collect_contexts(spark: SparkSession, folder: str) -> DataFrame:
    """Collect each request's logged passages in rank order, keeping duplicates; empty if no hit has metadata."""
    tables = Folder(spark, folder)
    log = tables.read(HIT_LOG)
    passages = logged_results(log, tables.read(INDEX_METADATA))
    return results.with_contexts(
        log.select("request_id").distinct(), passages, "request_id"
    )


def context_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Format the contexts of each /generate request as a bulleted list."""
    return (
        Folder(spark, folder)
        .requests(GENERATE)
        .select("request_id", prompts.format_contexts("texts").alias("block"))
    )


def supplied_prompts(spark: SparkSession, folder: str) -> DataFrame:
    """Build the prompt for each /generate request."""
    prompt = prompts.build_prompt("query", "texts").alias("prompt")
    return Folder(spark, folder).requests(GENERATE).select("request_id", prompt)


def responses_json(spark: SparkSession, folder: str) -> DataFrame:
    """Serialize responses to JSON: vectors for /embed, an answer for /generate and logged hits for /search."""
    tables = Folder(spark, folder)
    embed_requests = tables.requests(EMBED)
    passages = logged_results(tables.read(HIT_LOG), tables.read(INDEX_METADATA))
    embed_responses, generate_responses, search_responses = (
        df.select(
            "request_id",
            F.lit(endpoint).alias("endpoint"),
            serialize_response("response").alias("response"),
        )
        for endpoint, df in (
            (
                EMBED,
                serving.build_embedding_responses(
                    embed_requests, serving.embed_request_texts(embed_requests)
                ),
            ),
            (
                GENERATE,
                serving.build_answer_responses(
                    serving.generate_for_requests(tables.requests(GENERATE))
                ),
            ),
            (SEARCH, results.build_search_responses(tables.requests(SEARCH), passages)),
        )
    )
    return embed_responses.union(generate_responses).union(search_responses)


def _read_distinct_pages(spark: SparkSession, folder: str) -> DataFrame:
    return chunking.deduplicate_pages(Folder(spark, folder).read(DOC_PAGES))
