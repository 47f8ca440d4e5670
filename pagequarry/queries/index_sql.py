"""SQL equivalents of the queries in ``queries.index``."""

from pagequarry.queries.shared_sql import (
    CHUNK_ID,
    DEDUPLICATED_BATCH,
    LIVE_CHUNKS,
    LOADED_STORE,
    STORED_VECTORS,
    VALID_QUESTIONS,
    chunks,
    documents,
    with_hashed_embedding,
    int_id,
    nearest,
    pages,
    is_valid_vector,
)

_VECTOR_COUNTS = (
    "(select chunk_int_id, count(*) as copies from index_vectors group by chunk_int_id)"
)

FRESH_INDEX = DEDUPLICATED_BATCH

FRESH_VECTORS = f"select chunk_int_id, embedding from ({DEDUPLICATED_BATCH})"

FRESH_METADATA = f"select * exclude (embedding) from ({DEDUPLICATED_BATCH})"

EXTENDED_INDEX = f"""
select chunk_int_id, coalesce(old.chunk_id, new.chunk_id) as chunk_id, coalesce(old.source, new.source) as source,
       coalesce(copies, if(new.chunk_id is null, 0, 1)) as n_vectors,
       new.chunk_id is not null and copies is null as vector_added,
       new.chunk_id is not null and old.chunk_id is null as metadata_added
from index_metadata old full join {_VECTOR_COUNTS} using (chunk_int_id) full join ({DEDUPLICATED_BATCH}) new using (chunk_int_id)"""

APPENDED_VECTORS = f"""
select * from index_vectors union all select chunk_int_id, embedding from embedded_chunks where {is_valid_vector("embedding")}"""

UPSERTED_INDEX = f"""
with batch as ({DEDUPLICATED_BATCH}),
outdated as (
    select chunk_int_id from batch union select chunk_int_id from index_metadata semi join batch using (source)
)
select chunk_int_id, chunk_id, source, coalesce(copies, 0) as n_vectors, false as from_batch
from index_metadata full join {_VECTOR_COUNTS} using (chunk_int_id) anti join outdated using (chunk_int_id)
union all
select chunk_int_id, chunk_id, source, 1, true from batch"""

PRUNED_CHUNKS = f"""
select chunk_int_id, source, coalesce(copies, 0) as vectors_removed
from index_metadata left join {_VECTOR_COUNTS} using (chunk_int_id)
where '/data/' || source not in (select path from stored_files)"""

COMPACTED_INDEX = f"""
select chunk_int_id, source, embedding, copies - 1 as copies_dropped
from {LIVE_CHUNKS} join {_VECTOR_COUNTS} using (chunk_int_id)"""

ID_MAP = f"""
select old_int_id, new_id as chunk_id, {int_id("new_id")} as chunk_int_id,
       row_number() over (partition by new_id order by copies is null, old_int_id) = 1 as kept
from (select chunk_int_id as old_int_id, {CHUNK_ID} as new_id, copies
      from index_metadata left join {_VECTOR_COUNTS} using (chunk_int_id))"""

SYNCED_CHUNKS = f"""
with loaded as ({LOADED_STORE}),
loaded_pages as ({pages("loaded")}),
stored_pages as ({pages("stored_files")}),
new as materialized ({chunks("loaded_pages")})
select *, chunk_id not in (select chunk_id from ({chunks("stored_pages")})) as added
from ({with_hashed_embedding("new", "content")})"""

HITS_OR_REJECTIONS = f"""
with winners as (
    select chunk_int_id, content from index_metadata
    qualify row_number() over (partition by chunk_int_id order by chunk_id) = 1
),
texts as (select query_id, query, top_k from {VALID_QUESTIONS}),
asked_anew as materialized ({with_hashed_embedding("texts", "query")}),
old as materialized (select distinct * from {STORED_VECTORS} semi join winners using (chunk_int_id)),
new as materialized (select chunk_int_id, embedding from ({with_hashed_embedding("winners", "content")})),
hits as (
    select 'stored' as name, * from ({nearest(VALID_QUESTIONS, "old", decimals=6)})
    union all select 'stand_in', * from ({nearest("asked_anew", "new", decimals=6)})
),
lists as (select name, query_id, list(chunk_int_id order by rank) as ids from hits group by all),
names as (select unnest(['stored', 'stand_in']) as name)
select texts.query_id, own.name as index_embedder, other.name as question_embedder, own.name <> other.name as refused,
       case when not refused then coalesce(ids, []) end as chunk_int_ids
from texts cross join names own cross join names other
left join lists on lists.query_id = texts.query_id and lists.name = own.name"""

INDEX_INTEGRITY_ERRORS = f"""
select * from (
    select chunk_int_id, coalesce(copies, 0) as n_vectors, source,
           case when source is null then 'no_metadata'
                when copies is null then 'no_vector'
                when chunk_int_id not in (select chunk_int_id from {STORED_VECTORS}) then 'bad_vector'
                when copies > 1 then 'repeated' end as fault
    from index_metadata full join {_VECTOR_COUNTS} using (chunk_int_id)
) where fault is not null"""

VECTOR_PROFILE = """
with vectors as (
    select 'embedded_chunks' as table_name, embedding from embedded_chunks
    union all select 'index_vectors', embedding from index_vectors
    union all select 'questions', embedding from questions
), measured as (
    select table_name, coalesce(len(embedding), -1)::int as dim,
           len(list_filter(embedding, lambda x: x is null or not isfinite(x))) > 0 as bad,
           case when not bad then sqrt(list_sum(list_transform(embedding, lambda x: x::double * x::double))) end as norm
    from vectors
)
select table_name, dim, count(*) as n_rows, count(*) filter (bad) as n_bad, min(norm) as min_norm, max(norm) as max_norm
from measured group by table_name, dim"""

STORE_COVERAGE = f"""
with indexed as (
    select source, count(*) as chunks,
           count(*) filter (chunk_int_id in (select chunk_int_id from {STORED_VECTORS})) as searchable
    from index_metadata group by source
)
select source, coalesce(chunks, 0) as n_chunks, coalesce(searchable, 0) as n_searchable,
       case when content is null then 'not_stored'
            when n_searchable = 0 then 'not_indexed'
            when n_searchable < n_chunks then 'partial'
            else 'searchable' end as status
from indexed full join ({documents("stored_files")}) using (source)"""
