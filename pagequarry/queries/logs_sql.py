"""SQL equivalents of the queries in ``queries.logs``."""

from pagequarry.queries.shared_sql import (
    DISTINCT_HITS,
    NORMALIZED_QUESTION,
    answer,
    prompt,
    requests_to,
    join_words,
    utc_day,
    split_words,
)

_SEARCH_REQUESTS = requests_to("/search", "/answer")
_HAS_METADATA = "chunk_int_id in (select chunk_int_id from index_metadata)"

LOGGED_RESULTS = f"""
select request_id, slot as rank, chunk_int_id, score, content, source
from {DISTINCT_HITS} join index_metadata using (chunk_int_id)"""

LOGGED_CONTEXTS = f"select request_id, list(content order by rank) as found from ({LOGGED_RESULTS}) group by request_id"

_ANSWER_REQUESTS_WITH_CONTEXTS = f"""(
select request_id, query, coalesce(found, []) as contexts
from {requests_to("/answer")} left join ({LOGGED_CONTEXTS}) using (request_id))"""

ORPHAN_IDS = f"""
select chunk_int_id, count(*) as n_hits, count(distinct request_id) as n_requests, min(slot) as best_slot,
       max(logged_at) as last_seen
from {DISTINCT_HITS} where chunk_int_id is not null and not {_HAS_METADATA} group by chunk_int_id"""

LOGGED_PROMPTS = f"select request_id, contexts, {prompt('contexts')} as prompt from {_ANSWER_REQUESTS_WITH_CONTEXTS}"

LOGGED_ANSWERS = f"select request_id, {answer('contexts')} as answer from {_ANSWER_REQUESTS_WITH_CONTEXTS}"

PROMPTS_WITHIN_BUDGET = f"""
select request_id, n_contexts, n::int as n_kept, len({split_words("prompt")})::int as prompt_words, prompt
from (select request_id, len(contexts)::int as n_contexts, n, {prompt("contexts[:n]")} as prompt
      from (select *, unnest(range(len(contexts) + 1)) as n from {_ANSWER_REQUESTS_WITH_CONTEXTS}))
where n = 0 or prompt_words <= 400
qualify row_number() over (partition by request_id order by n desc) = 1"""

EXPANDED_HITS = f"""
with places as (
    select source, page_num, chunk_index::bigint as place, {split_words("arg_min(content, chunk_int_id)")} as w
    from index_metadata group by all
)
select request_id, slot as rank, m.source, m.page_num,
       {join_words("list_concat(earlier.w[:150], " + split_words("m.content") + ", later.w[51:])")} as passage
from {DISTINCT_HITS} join index_metadata m using (chunk_int_id)
left join places earlier on (earlier.source, earlier.page_num, earlier.place + 1) = (m.source, m.page_num, chunk_index)
left join places later on (later.source, later.page_num, later.place - 1) = (m.source, m.page_num, chunk_index)"""

DAILY_HIT_BREAKDOWN = f"""
with slots as (
    select request_id, {utc_day("min(logged_at) over (partition by request_id)")} as day,
           case when chunk_int_id is null then 'padding'
                when not {_HAS_METADATA} then 'orphan'
                when slot > min(slot) over (partition by request_id, chunk_int_id) then 'repeat'
                else 'useful' end as kind
    from {DISTINCT_HITS}
)
select day, count(distinct request_id) as n_requests,
       n_requests - count(distinct request_id) filter (kind = 'useful') as n_empty,
       count(*) filter (kind = 'padding') as n_padding, count(*) filter (kind = 'orphan') as n_orphan,
       count(*) filter (kind = 'repeat') as n_repeat, count(*) filter (kind = 'useful') as n_useful
from slots group by day"""

SOURCE_USAGE = """
select source, count(distinct chunk_id) as n_chunks, count(distinct chunk_id) filter (slot is not null) as n_chunks_hit,
       count(distinct request_id) as n_requests, count(distinct request_id) filter (slot = 1) as n_first,
       min(score) filter (isfinite(score)) as best_score
from index_metadata left join hit_log using (chunk_int_id) group by source"""

COVERAGE_GAPS = f"""
with verdicts as (
    select request_id, count(*) filter ({_HAS_METADATA} and score <= 1.1) = 0 as weak from hit_log group by request_id
)
select {NORMALIZED_QUESTION} as question, count(*) as n_requests, count(*) filter (weak) as n_weak,
       max(received_at) filter (weak) as last_asked
from {_SEARCH_REQUESTS} join verdicts using (request_id) group by question having n_weak > 0"""

FREQUENT_QUESTIONS = f"""
select {NORMALIZED_QUESTION} as question, count(*) as n_requests from {_SEARCH_REQUESTS} group by question
qualify n_requests * 500 >= sum(n_requests) over ()"""

# Exact reference values for the approximate queries score_quantiles and distinct_traffic.
BEST_SCORES_BY_DAY = f"""
select day, list(score order by score) as scores
from (select {utc_day("min(logged_at)")} as day, min(score) as score from hit_log
      where chunk_int_id is not null and isfinite(score) group by request_id)
group by day"""

EXACT_DISTINCT_TRAFFIC = f"""
select {utc_day("received_at")} as day, endpoint, count(*) as n_requests,
       count(distinct {NORMALIZED_QUESTION}) as n_questions, count(distinct client_id) as n_clients
from {_SEARCH_REQUESTS} group by day, endpoint"""
