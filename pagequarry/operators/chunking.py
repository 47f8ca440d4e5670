"""Split pages into overlapping word windows (chunks), and rebuild pages from their chunks."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagequarry.functions.ids import chunk_id, id_to_int64
from pagequarry.functions.lists import collect_ordered_list, coalesce_to_empty_array
from pagequarry.functions.text import has_words, split_words, word_count, word_window
from pagequarry.operators.joins import lookup_join, semi_join, union_by_name, anti_join
from pagequarry.schemas import INDEX_METADATA

PAGE_KEY = ["source", "page_num"]
CHUNK_KEY = [*PAGE_KEY, "chunk_index"]


@dataclass(frozen=True)
class Chunking:
    """Sliding windows of up to ``size`` words, where adjacent windows share ``overlap`` words.

    A window starts every ``stride`` words until the text ends, so the last may be fully contained in the previous one.
    """

    size: int = 200
    overlap: int = 50

    def __post_init__(self):
        if not 0 <= self.overlap < self.size:
            raise ValueError(
                f"need 0 <= overlap < size, but overlap is {self.overlap} and size is {self.size}"
            )

    @property
    def stride(self) -> int:
        return self.size - self.overlap

    def starts(self, n_words: Column) -> Column:
        """Return the zero-based word offset of each window."""
        return coalesce_to_empty_array(
            F.when(n_words > 0, F.sequence(F.lit(0), n_words - 1, F.lit(self.stride)))
        )

    def lengths(self, n_words: Column) -> Column:
        """Return the number of words in each window."""
        return F.transform(
            self.starts(n_words),
            lambda start: F.least(n_words - start, F.lit(self.size)),
        )

    def embedded_words(self, n_words: Column) -> Column:
        """Return the total word count across all windows, counting overlapping words once per window."""
        return F.aggregate(
            self.lengths(n_words),
            F.lit(0).cast("bigint"),
            lambda total, length: total + length,
        )

    def windows(self, words: Column) -> Column:
        """Return the chunks of one page as an array of (chunk_index, content) structs."""
        return F.transform(
            self.starts(F.array_size(words)),
            lambda start, i: F.struct(
                i.alias("chunk_index"),
                word_window(words, start, self.size).alias("content"),
            ),
        )


def deduplicate_pages(pages: DataFrame) -> DataFrame:
    """Deduplicate on the page key. The shuffle also spreads the pages of a long document across all tasks."""
    return pages.dropDuplicates(PAGE_KEY)


def drop_blank_pages(pages: DataFrame) -> DataFrame:
    """Keep pages with at least one word. Page numbers are preserved, so dropped pages leave gaps."""
    return pages.filter(has_words("text"))


def documents_to_pages(documents: DataFrame) -> DataFrame:
    """Convert (doc_id, text) rows to pages, treating each document as a single-page file."""
    source = F.concat(F.lit("doc-"), "doc_id", F.lit(".txt"))
    return documents.select(source.alias("source"), F.lit(1).alias("page_num"), "text")


def split_pages(pages: DataFrame, chunking: Chunking = Chunking()) -> DataFrame:
    """Explode pages into one row per window, replacing ``text`` with ``chunk_index`` and ``content``. No shuffle."""
    with_words = pages.withColumn("words", split_words("text")).drop("text")
    return with_words.select("*", F.inline(chunking.windows(F.col("words")))).drop(
        "words"
    )


def with_chunk_ids(chunks: DataFrame) -> DataFrame:
    """Add ``chunk_id`` and ``chunk_int_id``, derived from each chunk's key and content."""
    with_id = chunks.withColumn("chunk_id", chunk_id(*CHUNK_KEY, "content"))
    return with_id.withColumn("chunk_int_id", id_to_int64("chunk_id"))


def chunk_pages(pages: DataFrame, chunking: Chunking = Chunking()) -> DataFrame:
    """Split (source, page_num, text) rows into chunks with ids. Chunks never span pages; blank pages produce none."""
    return with_chunk_ids(split_pages(pages, chunking)).select(*INDEX_METADATA.columns)


def build_ingest_report(pages: DataFrame, chunking: Chunking = Chunking()) -> DataFrame:
    """Report text volume and embedding cost per document, computed from word counts without building the chunks."""
    n_words = F.col("page_words")
    page_num = F.col("page_num")
    redundant_chunks = F.filter(
        chunking.lengths(n_words),
        lambda length, i: (i > 0) & (length <= chunking.overlap),
    )
    page_word_counts = pages.select(
        *PAGE_KEY, word_count("text").alias("page_words")
    ).distinct()
    return page_word_counts.groupBy("source").agg(
        F.count("*").alias("n_pages"),
        (F.greatest(F.max(page_num), F.lit(0)) - F.count_if(page_num >= 1)).alias(
            "missing_pages"
        ),
        F.count_if(n_words == 0).alias("blank_pages"),
        F.sum(n_words).alias("n_words"),
        F.sum(F.array_size(chunking.starts(n_words))).alias("n_chunks"),
        F.sum(chunking.embedded_words(n_words)).alias("embedded_words"),
        F.sum(F.array_size(redundant_chunks)).alias("redundant_chunks"),
    )


def deduplicate_chunks(chunks: DataFrame) -> DataFrame:
    """Deduplicate to (source, page_num, chunk_index, content). If a document was indexed twice, keep the lowest id."""
    return chunks.groupBy(*CHUNK_KEY).agg(
        F.min_by("content", "chunk_int_id").alias("content")
    )


def rebuild_pages(chunks: DataFrame, chunking: Chunking = Chunking()) -> DataFrame:
    """Rebuild each page's text from its chunks. The text is null if a chunk is missing or overlaps do not match."""
    stride, words = chunking.stride, F.col("words")
    n_chunks = F.count_distinct("chunk_index").cast("int").alias("n_chunks")
    is_contiguous = (F.min("chunk_index") == 0) & (F.max("chunk_index") == n_chunks - 1)
    # Detect gaps from chunk indices alone, so text is collected only for groups that originally fit on one page.
    incomplete_pages = (
        chunks.groupBy(*PAGE_KEY)
        .agg(n_chunks, is_contiguous.alias("complete"))
        .filter("not complete")
    )
    valid_chunks = deduplicate_chunks(
        anti_join(chunks, incomplete_pages.select(*PAGE_KEY))
    )
    pages = valid_chunks.groupBy(*PAGE_KEY).agg(
        F.transform(collect_ordered_list("content", "chunk_index"), split_words).alias(
            "words"
        )
    )
    # A chunk's words past the stride must match the start of the next chunk. The last chunk must have none.
    overlap_matches = F.transform(
        words,
        lambda chunk, i: _drop_leading_words(chunk, stride)
        == F.slice(coalesce_to_empty_array(F.get(words, i + 1)), 1, chunking.overlap),
    )
    checked_pages = pages.withColumn("complete", F.array_min(overlap_matches))
    text = F.array_join(
        F.flatten(F.transform(words, lambda chunk: F.slice(chunk, 1, stride))), " "
    )
    columns = [
        F.array_size(words).alias("n_chunks"),
        "complete",
        F.when(F.col("complete"), text).alias("text"),
    ]
    return union_by_name(checked_pages.select(*PAGE_KEY, *columns), incomplete_pages)


def expand_chunk_context(
    chunks: DataFrame, corpus: DataFrame, chunking: Chunking = Chunking()
) -> DataFrame:
    """Add ``passage``: each chunk merged with its adjacent chunks in ``corpus``, without repeating the overlap."""
    chunk_index = F.col("chunk_index").cast("bigint")
    neighbour_keys = chunks.select(
        *PAGE_KEY,
        F.explode(F.array(chunk_index - 1, chunk_index + 1)).alias("chunk_index"),
    )
    neighbours = deduplicate_chunks(
        semi_join(corpus.withColumn("chunk_index", chunk_index), neighbour_keys)
    )
    expanded = chunks
    for side, offset in (("before", 1), ("after", -1)):
        shifted = neighbours.select(
            *PAGE_KEY,
            (chunk_index + offset).alias("chunk_index"),
            F.col("content").alias(side),
        )
        expanded = lookup_join(
            expanded.withColumn("chunk_index", chunk_index), shifted, CHUNK_KEY, "left"
        )
    before = coalesce_to_empty_array(split_words("before"))
    after = coalesce_to_empty_array(split_words("after"))
    words = F.concat(
        F.slice(before, 1, chunking.stride),
        split_words("content"),
        _drop_leading_words(after, chunking.overlap),
    )
    return expanded.withColumn("passage", F.array_join(words, " ")).drop(
        "before", "after"
    )


def _drop_leading_words(words: Column, count: int) -> Column:
    return F.slice(words, count + 1, 1 << 30)
