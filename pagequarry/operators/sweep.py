"""Parameter sweep over chunk size and overlap, comparing embedding cost and retrieval quality."""

from collections.abc import Callable, Iterator, Sequence

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagequarry.functions.text import has_words, normalize_whitespace, word_window
from pagequarry.operators.blocks import BlockAssignments, scan_blocks
from pagequarry.operators.chunking import (
    PAGE_KEY,
    CHUNK_KEY,
    Chunking,
    drop_blank_pages,
    with_chunk_ids,
)
from pagequarry.operators.embedding import Embedding, with_embedding
from pagequarry.operators.joins import lookup_join, union_by_name
from pagequarry.operators.knn import nearest
from pagequarry.operators.search import TEXT_SCORE_DECIMALS, embed_questions
from pagequarry.runtime import materialize, ensure_parallelism

DEFAULT_CHUNKING_GRID = (
    Chunking(100, 0),
    Chunking(100, 25),
    Chunking(200, 0),
    Chunking(200, 50),
    Chunking(400, 100),
)


def chunking_sweep(
    pages: DataFrame,
    eval_queries: DataFrame,
    settings: Sequence[Chunking] = DEFAULT_CHUNKING_GRID,
    embedding: Embedding = Embedding(),
    top_k: int = 3,
) -> DataFrame:
    """For each setting, report the cost of embedding the corpus and how many known quotations a search retrieves.

    ``eval_queries`` has columns (query_id, query). A query counts toward ``n_answerable`` if a page contains it as an
    exact phrase, ``n_found`` if one of its hits is from such a page, and ``n_whole`` if a hit contains the full phrase.
    """
    pages = materialize(
        ensure_parallelism(drop_blank_pages(pages)).select(
            *PAGE_KEY, normalize_whitespace("text").alias("text")
        )
    )
    eval_queries = embed_questions(eval_queries.filter(has_words("query")), embedding)
    eval_queries = materialize(
        eval_queries.withColumn(
            "phrase", _pad_with_spaces(normalize_whitespace("query"))
        )
    )

    setting_ids = pages.sparkSession.range(len(settings)).select(
        F.col("id").cast("int").alias("setting")
    )
    partial_metrics = union_by_name(
        setting_ids.withColumn(
            "n_answerable", F.lit(_count_answerable(eval_queries, pages))
        ),
        _compute_costs(pages, settings),
        _evaluate_settings(pages, eval_queries, settings, embedding, top_k),
    )
    metric_names = ["n_chunks", "embedded_words", "n_answerable", "n_found", "n_whole"]
    totals = (
        partial_metrics.groupBy("setting")
        .agg(*(F.sum(name).alias(name) for name in metric_names))
        .fillna(0)
    )
    size = _get_setting_attribute(settings, "size")
    overlap = _get_setting_attribute(settings, "overlap")
    return totals.select(
        size.alias("chunk_size"), overlap.alias("overlap"), *metric_names
    )


def _compute_costs(pages: DataFrame, settings: Sequence[Chunking]) -> DataFrame:
    """Compute the number of chunks and embedded words per page and setting, using only the page's word count."""

    def compute_cost(setting: Chunking) -> Column:
        n_words = F.col("n_words")
        n_chunks = F.array_size(setting.starts(n_words)).alias("n_chunks")
        return F.struct(
            n_chunks, setting.embedded_words(n_words).alias("embedded_words")
        )

    word_counts = pages.select(F.array_size(_words()).alias("n_words"))
    return word_counts.select(
        F.posexplode(_array_per_setting(settings, compute_cost)).alias(
            "setting", "cost"
        )
    ).select("setting", "cost.*")


def _evaluate_settings(
    pages: DataFrame,
    eval_queries: DataFrame,
    settings: Sequence[Chunking],
    embedding: Embedding,
    top_k: int,
) -> DataFrame:
    """Flag page-level and chunk-level matches per query and setting, using a single search partitioned by setting."""
    windows = F.posexplode(
        _array_per_setting(settings, lambda setting: setting.windows(F.col("words")))
    ).alias("cell", "windows")
    chunks = (
        pages.select(*PAGE_KEY, _words().alias("words"))
        .select(*PAGE_KEY, windows)
        .select(*PAGE_KEY, "cell", F.inline("windows"))
    )
    corpus = with_embedding(with_chunk_ids(chunks), "content", embedding.strict())

    trials = eval_queries.withColumn(
        "setting", F.explode(F.lit(list(range(len(settings)))))
    )
    trials = trials.withColumn("query_id", F.concat_ws(":", "setting", "query_id"))
    queries = trials.select(
        "query_id",
        F.lit(top_k).alias("top_k"),
        "embedding",
        F.array("setting").alias("cells"),
    )
    hits = nearest(
        queries,
        corpus.select("chunk_int_id", *CHUNK_KEY, "cell", "embedding"),
        decimals=TEXT_SCORE_DECIMALS,
    )

    content = word_window(
        _words(),
        F.col("chunk_index") * _get_setting_attribute(settings, "stride"),
        _get_setting_attribute(settings, "size"),
    )
    in_page, in_chunk = (
        _pad_with_spaces(text).contains(F.col("phrase")).cast("int")
        for text in ("text", content)
    )
    return (
        lookup_join(hits, pages, PAGE_KEY)
        .join(trials.select("query_id", "setting", "phrase"), "query_id")
        .groupBy("setting", "query_id")
        .agg(F.max(in_page).alias("n_found"), F.max(in_chunk).alias("n_whole"))
    )


def _count_answerable(eval_queries: DataFrame, pages: DataFrame) -> int:
    texts = pages.select(_pad_with_spaces("text").alias("text"))
    return (
        scan_blocks(
            eval_queries.select("query_id", "phrase"),
            texts,
            _find_phrase_matches,
            "query_id long",
        )
        .rows.distinct()
        .count()
    )


def _find_phrase_matches(
    queries: pa.Table, visits: BlockAssignments
) -> Iterator[pa.Table]:
    """Yield the ids of queries whose phrase occurs in any text, scanning each text once (Aho and Corasick, 1975)."""
    phrases = queries["phrase"].to_pylist()
    automaton = ahocorasick.Automaton()
    matched = set()
    for phrase in phrases:
        automaton.add_word(phrase, phrase)
    automaton.make_automaton()
    for _, block in visits:
        for text in block["text"]:
            matched.update(phrase for _, phrase in automaton.iter(text.as_py()))
    yield queries.select(["query_id"]).filter([phrase in matched for phrase in phrases])


def _array_per_setting(
    settings: Sequence[Chunking], build_column: Callable[[Chunking], Column]
) -> Column:
    return F.array(*map(build_column, settings))


def _get_setting_attribute(settings: Sequence[Chunking], attribute: str) -> Column:
    """Look up ``attribute`` on the setting indexed by the row's ``setting`` column."""
    return F.lit([getattr(setting, attribute) for setting in settings])[
        F.col("setting")
    ]


def _words() -> Column:
    """Split ``text`` into words. Whitespace is already normalized, so splitting on a single space is enough."""
    return F.split("text", " ")


def _pad_with_spaces(text: Column | str) -> Column:
    """Add a space at both ends so that substring checks on whitespace-normalized text match only whole words."""
    return F.concat(F.lit(" "), text, F.lit(" "))
