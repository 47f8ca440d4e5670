"""SQL equivalents of the queries in ``queries.ingest``."""

from pagequarry.queries.shared_sql import (
    DISTINCT_PAGES,
    LIVE_CHUNKS,
    UPLOADED_STORE,
    chunks,
    with_hashed_embedding,
    pages,
    join_words,
    split_documents,
    is_valid_vector,
    split_words,
)

STORED_PAGES = pages("stored_files")

# Omits the error message because its wording is parser-specific.
EXTRACTION_ERRORS = f"""
select source, good::int as pages_read from ({split_documents("stored_files")}) where good < len(pages)"""

PAGE_CHUNKS = chunks(DISTINCT_PAGES)

_STORED_CHUNKS = chunks(f"({STORED_PAGES})")

EMBEDDED_STORE = with_hashed_embedding(f"({_STORED_CHUNKS})", "content")

EMBEDDED_PAGES = with_hashed_embedding(f"({PAGE_CHUNKS})", "content")

CHUNK_CHANGES = f"""
with uploaded as ({UPLOADED_STORE}),
uploaded_pages as ({pages("uploaded")}),
old as materialized ({_STORED_CHUNKS}),
new as materialized ({chunks("uploaded_pages")}),
added as (select * from new anti join old using (chunk_id))
select chunk_id, 'added' as change, source, page_num, chunk_index, embedding from ({with_hashed_embedding("added", "content")})
union all
select chunk_id, 'removed', source, page_num, chunk_index, null from old anti join new using (chunk_id)"""

NEW_VECTORS = f"select chunk_id, chunk_int_id, embedding from ({with_hashed_embedding('index_metadata', 'content')})"

VECTORS_OR_FAILURES = f"""
select chunk_id, source, length(content) > 4000 as failed, if(failed, [], embedding) as embedding
from ({EMBEDDED_PAGES})"""

REUSED_VECTORS = f"""
select chunk_id, source, donor_id, donors.embedding
from (select distinct chunk_id, source, content from embedded_chunks where not {is_valid_vector("embedding")})
left join (
    select content, min(chunk_int_id) as donor_id, arg_min(embedding, chunk_int_id) as embedding
    from {LIVE_CHUNKS} group by content
) donors using (content)"""

REBUILT_PAGES = f"""
with taken as (
    select source, page_num, chunk_index, {split_words("content")} as w from index_metadata
    qualify row_number() over (partition by source, page_num, chunk_index order by chunk_int_id) = 1
), ordered as (
    select *, row_number() over page - 1 as place, lead(w) over page as next
    from taken window page as (partition by source, page_num order by chunk_index)
)
select source, page_num, count(*)::int as n_chunks,
       bool_and(chunk_index = place and if(next is null, len(w) <= 150, w[151:] = next[:50])) as complete,
       case when complete then {join_words("flatten(list(w[:150] order by chunk_index))")} end as text
from ordered group by source, page_num"""

INGEST_REPORT = f"""
with counted as (select source, page_num, coalesce(len({split_words("text")}), 0) as n from {DISTINCT_PAGES}),
cut as (select *, list_transform(range(0, n, 150), lambda i: least(200, n - i)) as lengths from counted)
select source, count(*) as n_pages,
       greatest(max(page_num), 0) - count(*) filter (page_num >= 1) as missing_pages,
       count(*) filter (n = 0) as blank_pages,
       sum(n)::bigint as n_words,
       sum(len(lengths))::bigint as n_chunks,
       coalesce(sum(list_sum(lengths)), 0)::bigint as embedded_words,
       sum(len(list_filter(lengths[2:], lambda size: size <= 50)))::bigint as redundant_chunks
from cut group by source"""
