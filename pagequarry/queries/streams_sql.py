"""Reference SQL for the final results of ``queries.streams``, where they differ from those of a batch job."""

from pagequarry.queries.index_sql import EXTENDED_INDEX
from pagequarry.queries.serving_sql import (
    GENERATED_ANSWERS,
    REQUEST_ANSWERS,
    REQUEST_RESULTS,
    REQUESTED_VECTORS,
)
from pagequarry.queries.shared_sql import (
    DISTINCT_HITS,
    LATEST_UPLOADS,
    PARSED_REQUESTS,
    VALID_QUESTIONS,
    best,
    chunks,
    with_hashed_embedding,
    pages,
    requests_to,
    score_all_pairs,
    is_valid_vector,
)

LATEST_UPLOAD_CHUNKS = f"""
with latest as ({LATEST_UPLOADS}), latest_pages as ({pages("latest")}), latest_chunks as ({chunks("latest_pages")})
select * from ({with_hashed_embedding("latest_chunks", "content")})"""

INDEX_GROWTH = f"select * exclude (chunk_id, source) from ({EXTENDED_INDEX})"

REPLY_ITEMS = f"""
with items as (
    select request_id, text_index + 1 as item, embedding from ({REQUESTED_VECTORS})
    union all by name select request_id, rank as item, score, content, source from ({REQUEST_RESULTS})
    union all by name select request_id, 1 as item, answer from ({GENERATED_ANSWERS})
    union all by name select request_id, 1 as item, answer from ({REQUEST_ANSWERS})
)
select request_id, coalesce(item, 0) as item, endpoint, accepted, embedding, score, content, source, answer
from ({PARSED_REQUESTS}) left join items using (request_id)"""

BEST_NEW_PASSAGES = f"""
with arrived as (
    select distinct chunk_int_id, chunk_id, source, embedding from embedded_chunks where {is_valid_vector("embedding")}
)
select * exclude (chunk_int_id) from ({best(score_all_pairs(VALID_QUESTIONS, "arrived"), ties="chunk_int_id, chunk_id")})"""

HOURLY_LOAD = f"""
select to_timestamp(floor(epoch(received_at) / 3600) * 3600) as hour_start, endpoint, count(*) as n_requests,
       count(*) filter (not accepted) as n_rejected, coalesce(sum(top_k), 0)::bigint as hits_asked
from ({PARSED_REQUESTS}) group by hour_start, endpoint"""

REQUEST_OUTCOMES = f"""
select r.request_id,
       case when count(chunk_int_id) > 0 then 'served' when count(slot) > 0 then 'empty' else 'timeout' end as outcome,
       count(chunk_int_id) as n_hits, min(epoch_us(logged_at) - epoch_us(received_at)) as latency_us
from {requests_to("/search", "/answer")} r left join {DISTINCT_HITS} h
  on h.request_id = r.request_id and epoch_us(logged_at) - epoch_us(received_at) between 0 and 60000000
group by r.request_id"""
