"""SQL equivalents of the queries in ``queries.evaluation``."""

from pagequarry.queries.shared_sql import (
    DOCUMENT_PAGES,
    DEDUPLICATED_BATCH,
    LIVE_CHUNKS,
    LIVE_VECTORS,
    VALID_QUESTIONS,
    chunks,
    distance,
    nearest,
    join_words,
    text_results,
    split_words,
)

# Training data for score calibration and the reranker.
JUDGED_PAIRS = f"""
select query_id, chunk_int_id, grade, grade >= 1 as relevant, {distance("q.embedding", "c.embedding")} as score
from (select query_id, chunk_int_id, max(grade) as grade from relevance_labels where grade is not null group by all)
join {VALID_QUESTIONS} q using (query_id) join {LIVE_VECTORS} c using (chunk_int_id)"""

RETRIEVAL_QUALITY = f"""
with good as (
    select query_id, chunk_int_id, grade, row_number() over (partition by query_id order by grade desc) as ideal_rank
    from ({JUDGED_PAIRS}) where relevant
)
select query_id, count(*) as n_relevant, count(rank) / count(*) as recall,
       coalesce(1 / min(rank), 0) as reciprocal_rank,
       coalesce(sum(grade / log2(rank + 1)), 0) / sum(grade / log2(ideal_rank + 1)) filter (ideal_rank <= 5) as ndcg
from good left join ({nearest(VALID_QUESTIONS, LIVE_VECTORS, "5")}) using (query_id, chunk_int_id) group by query_id"""

EMBEDDER_AGREEMENT = f"""
with wanted as (select query_id, query, top_k from {VALID_QUESTIONS}),
lists as (
    select query_id, chunk_int_id, old.rank as old_rank, new.rank as new_rank
    from ({nearest(VALID_QUESTIONS, LIVE_VECTORS)}) old
    full join ({text_results("wanted", LIVE_CHUNKS)}) new using (query_id, chunk_int_id)
)
select query_id, count(old_rank)::int as n_hits, count(old_rank + new_rank)::int as n_shared,
       min(chunk_int_id) filter (old_rank = 1) as old_first, min(chunk_int_id) filter (new_rank = 1) as new_first
from wanted left join lists using (query_id) group by query_id"""

REFRESH_IMPACT = f"""
with live as {LIVE_VECTORS},
refreshed as (
    from live union all select chunk_int_id, embedding from ({DEDUPLICATED_BATCH}) anti join live using (chunk_int_id)
),
lists as (
    select query_id, old.score as old_score, new.score as new_score
    from ({nearest(VALID_QUESTIONS, "live")}) old
    full join ({nearest(VALID_QUESTIONS, "refreshed")}) new using (query_id, chunk_int_id)
)
select query_id, count(new_score) filter (old_score is null)::int as n_entered,
       count(old_score) filter (new_score is null)::int as n_left,
       min(old_score) as old_best, min(new_score) as new_best
from {VALID_QUESTIONS} left join lists using (query_id) group by query_id"""


def _padded_phrase(text: str) -> str:
    return f"' ' || {join_words(split_words(text))} || ' '"


def _chunking_trial(size: int, overlap: int) -> str:
    return f"""(
    with cut as materialized ({chunks(DOCUMENT_PAGES, size, overlap)})
    select {size} as chunk_size, {overlap} as overlap, (select count(*) from cut) as n_chunks,
           (select coalesce(sum(len({split_words("content")})), 0)::bigint from cut) as embedded_words,
           (select count(distinct query_id) from quoted) as n_answerable,
           count(distinct query_id) filter ((query_id, source) in (select (query_id, source) from quoted)) as n_found,
           count(distinct query_id) filter (contains({_padded_phrase("content")}, phrase)) as n_whole
    from ({text_results("items", "cut")}) join items using (query_id))"""


CHUNKING_TRIALS = f"""
with items as materialized (
    select item_id as query_id, text as query, 3 as top_k, {_padded_phrase("text")} as phrase from benchmark
),
texts as materialized (select source, {_padded_phrase("text")} as text from {DOCUMENT_PAGES}),
quoted as materialized (select query_id, source from items, texts where contains(text, phrase))
{" union all ".join(_chunking_trial(*setting) for setting in ((100, 0), (100, 25), (200, 0), (200, 50), (400, 100)))}"""
