"""Reference SQL for the queries in ``queries.steps``."""

from pagequarry.queries.logs_sql import LOGGED_CONTEXTS
from pagequarry.queries.shared_sql import (
    CHUNK_ID,
    DISTINCT_HITS,
    DISTINCT_PAGES,
    WHITESPACE_CHARS,
    STORED_VECTORS,
    VALID_QUESTIONS,
    chunks,
    context_block,
    distance,
    with_hashed_embedding,
    int_id,
    prompt,
    requests_to,
    split_words,
)

_CHUNKS = f"({chunks(DISTINCT_PAGES)})"

SOURCE_NAMES = "select path, string_split(path, '/')[-1] as source from stored_files"

NON_BLANK_PAGES = f"select * from {DISTINCT_PAGES} where len({split_words('text')}) > 0"

PAGE_WORDS = (
    f"select source, page_num, {split_words('text')} as words from {DISTINCT_PAGES}"
)

STRIPPED_PAGES = f"""
select source, page_num, regexp_replace(text, '^[{WHITESPACE_CHARS}]+|[{WHITESPACE_CHARS}]+$', '', 'g') as text from {DISTINCT_PAGES}"""

CHUNK_ORDINALS = f"""
select source, page_num, chunk_index, chunk_index * 150 as first_word, len({split_words("content")})::int as n_words
from {_CHUNKS}"""

PAGE_WINDOWS = f"""
select source, page_num, coalesce(list(content order by chunk_index) filter (content is not null), []) as windows
from {DISTINCT_PAGES} left join {_CHUNKS} using (source, page_num) group by source, page_num"""

FLAT_CHUNKS = f"select source, page_num, chunk_index, content from {_CHUNKS}"

DERIVED_CHUNK_IDS = (
    f"select chunk_id as stored_id, {CHUNK_ID} as chunk_id from index_metadata"
)

INDEX_KEYS = (
    f"select chunk_id, {int_id('chunk_id')} as chunk_int_id from index_metadata"
)

REEMBEDDED_BATCH = with_hashed_embedding(
    "(select distinct * exclude (embedding) from embedded_chunks)", "content"
)

QUESTION_VECTORS = f"""
with asked as (select query_id, query from questions where query is not null)
select query_id, embedding from ({with_hashed_embedding("asked", "query")})"""

STAGED_BATCH = "select chunk_id, chunk_int_id, source, page_num, chunk_index, content, embedding from embedded_chunks"

BATCH_VECTORS = "select chunk_int_id, embedding from embedded_chunks"

DIMENSION_RANGE = """
select count(*) as n_rows, min(len(embedding))::int as min_dim, max(len(embedding))::int as max_dim
from embedded_chunks"""

LABELLED_DISTANCES = f"""
select distinct query_id, chunk_int_id, {distance("q.embedding", "c.embedding")} as score
from relevance_labels join {VALID_QUESTIONS} q using (query_id) join {STORED_VECTORS} c using (chunk_int_id)"""

VALID_HITS = f"select request_id, slot as rank, chunk_int_id, score from {DISTINCT_HITS} where chunk_int_id is not null"

RANKED_HITS = f"""
select request_id, row_number() over (partition by request_id order by score, chunk_int_id, slot)::int as rank,
       slot, chunk_int_id, score
from {DISTINCT_HITS} where chunk_int_id is not null and isfinite(score)"""

TOP_K_HITS = f"""
select request_id, rank, chunk_int_id, score
from ({RANKED_HITS}) join {requests_to("/search", "/answer")} using (request_id) where rank <= top_k"""

CONTEXTS_BY_REQUEST = f"""
select request_id, coalesce(found, []) as contexts
from (select distinct request_id from hit_log) left join ({LOGGED_CONTEXTS}) using (request_id)"""

CONTEXT_BLOCKS = f"select request_id, {context_block('texts')} as block from {requests_to('/generate')}"

SUPPLIED_PROMPTS = (
    f"select request_id, {prompt('texts')} as prompt from {requests_to('/generate')}"
)
