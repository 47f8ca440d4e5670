"""SQL equivalents of the queries in ``queries.search``."""

from pagequarry.queries.shared_sql import (
    DOCUMENT_PAGES,
    LIVE_CHUNKS,
    LIVE_VECTORS,
    STORED_VECTORS,
    VALID_QUESTIONS,
    best,
    chunks,
    distance,
    nearest,
    score_all_pairs,
    text_results,
    is_valid_vector,
    valid_texts,
)

_LIVE_PAIRS = score_all_pairs(
    VALID_QUESTIONS, f"(select source, chunk_int_id, embedding from {LIVE_CHUNKS})"
)
_TERMS = r"regexp_extract_all(lower({}), '[\p{{L}}\p{{M}}\p{{N}}]+')"


def _bm25(queries: str, depth: str) -> str:
    return f"""
    with split as (select chunk_int_id, {_TERMS.format("content")} as terms from index_metadata),
    corpus as (select count(*) as n, avg(len(terms)) as mean_length from split),
    postings as (
        select chunk_int_id, length, term, count(*) as tf, count(*) over (partition by term) as df
        from (select chunk_int_id, len(terms) as length, unnest(terms) as term from split)
        group by chunk_int_id, length, term
    ),
    asked as (select query_id, top_k, unnest(list_distinct({_TERMS.format("query")})) as term from {queries}),
    totals as (
        select query_id, top_k, chunk_int_id,
               round(sum(ln(1 + (n - df + 0.5) / (df + 0.5)) * 2.2 * tf
                         / (tf + 1.2 * (0.25 + 0.75 * length / mean_length))), 6) as score
        from asked join postings using (term), corpus where df <= n / 10 group by all
    )
    select * replace (-score as score) from ({best("select * replace (-score as score) from totals", depth)})"""


def _mean_vectors(table: str, key: str) -> str:
    return f"""
    select {key}, list(value order by place) as mean
    from (select {key}, place, sum(x::double) / count(*) as value
          from (select {key}, unnest(range(384)) as place, unnest(embedding) as x from {table}) group by all)
    group by {key}"""


def _rocchio_update(queries: str) -> str:
    hits = f"({nearest(queries, 'live', '4')}) join live using (chunk_int_id)"
    return f"""
    select query_id, top_k,
           list_transform(list_zip(embedding, mean), lambda z: z[1]::double / 2 + z[2] / 2) as embedding
    from original join ({_mean_vectors(hits, "query_id")}) using (query_id)"""


BENCHMARK_PASSAGES = text_results(
    "(select item_id as query_id, text as query, 3 as top_k from benchmark)",
    f"({chunks(DOCUMENT_PAGES)})",
)

NEAREST_VECTORS = nearest(VALID_QUESTIONS, STORED_VECTORS)

NEAREST_SOURCES = best(
    f"""
select * from ({_LIVE_PAIRS})
qualify row_number() over (partition by query_id, source order by score, chunk_int_id) = 1"""
)

NEAREST_RECENT_CHUNKS = f"""
with dated as (
    select chunk_int_id, source, modified_at, embedding
    from {LIVE_CHUNKS} join stored_files on path = '/data/' || source
), recent as (
    {score_all_pairs(VALID_QUESTIONS, "dated", where="epoch_us(asked_at) - epoch_us(modified_at) between 0 and 48 * 3600e6")}
)
select query_id, rank, chunk_int_id, score, source from ({best("from recent")})"""

CHUNKS_WITHIN_RADIUS = f"""
select query_id, count(score) as n_chunks, count(distinct source) as n_sources,
       coalesce(list(chunk_int_id order by score, chunk_int_id) filter (score is not null), [])[:top_k] as chunk_int_ids
from {VALID_QUESTIONS} left join (select * from ({_LIVE_PAIRS}) where score <= 0.8) using (query_id, top_k)
group by query_id, top_k"""

KEYWORD_HITS = _bm25(f"({valid_texts()})", "top_k")

FUSED_HITS = f"""
with fusion as (
    select query_id, chunk_int_id, v.rank as vector_rank, k.rank as keyword_rank,
           round(coalesce(1 / (60 + v.rank), 0) + coalesce(1 / (60 + k.rank), 0), 9) as fused
    from ({nearest(VALID_QUESTIONS, LIVE_VECTORS, "50")}) v
    full join ({_bm25(VALID_QUESTIONS, "50")}) k using (query_id, chunk_int_id)
)
select query_id, row_number() over (partition by query_id order by fused desc, chunk_int_id)::int as rank,
       chunk_int_id, vector_rank, keyword_rank, fused
from fusion join {VALID_QUESTIONS} using (query_id) qualify rank <= top_k"""

MMR_HITS = f"""
with recursive pool as materialized (
    select hits.*, embedding
    from ({nearest(VALID_QUESTIONS, LIVE_VECTORS, "20")}) hits join {LIVE_VECTORS} using (chunk_int_id)
), gaps as materialized (
    select query_id, a.chunk_int_id, a.score, b.chunk_int_id as other, {distance("a.embedding", "b.embedding")} as gap
    from pool a join pool b using (query_id)
), picks as (
    select query_id, 1 as rank, chunk_int_id, score, [chunk_int_id] as picked from pool where rank = 1
    union all
    select query_id, rank + 1, chunk_int_id, score, list_append(picked, chunk_int_id)
    from (select query_id, rank, picked, gaps.chunk_int_id, gaps.score, min(gap) - gaps.score as gain
          from picks join gaps using (query_id)
          where list_contains(picked, other) and not list_contains(picked, gaps.chunk_int_id)
          group by query_id, rank, picked, gaps.chunk_int_id, gaps.score)
    qualify row_number() over (partition by query_id order by gain desc, chunk_int_id) = 1
)
select query_id, rank, chunk_int_id, score from picks join {VALID_QUESTIONS} using (query_id) where rank <= top_k"""

HITS_AFTER_FEEDBACK = f"""
with live as materialized {LIVE_VECTORS}, original as materialized {VALID_QUESTIONS},
once as materialized ({_rocchio_update("original")}), twice as materialized ({_rocchio_update("once")})
{nearest("twice", "live")}"""

RELATED_SOURCES = f"""
with means as materialized (select source, mean as embedding from ({_mean_vectors(LIVE_CHUNKS, "source")})),
askers as (select source as query_id, 5 as top_k, embedding from means)
select query_id as source, rank, source as related_source, score
from ({best(score_all_pairs("askers", "means", 6, "query_id <> source"), ties="source")})"""

QUESTION_GROUPS = f"""
with recursive taken as materialized (select * from questions where query is not null and {is_valid_vector("embedding")}),
links as materialized (
    select a.query_id as here, b.query_id as there from taken a, taken b
    where {distance("a.embedding", "b.embedding")} <= 0.25
), reach as (
    select query_id, query_id as reached from taken
    union select query_id, there from reach join links on reached = here
)
select query_id, min(reached) as group_id, count(*) as group_size from reach group by query_id"""
