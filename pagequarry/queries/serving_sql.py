"""Reference SQL for the queries in ``queries.serving``."""

from pagequarry.queries.shared_sql import (
    DEDUPLICATED_BATCH,
    LOADED_STORE,
    PARSED_REQUESTS,
    STORED_VECTORS,
    answer,
    answers,
    chunks,
    with_hashed_embedding,
    nearest,
    pages,
    prompt,
    requests_to,
    text_results,
    valid_questions,
    valid_texts,
)

_STORED_RESULTS = f"""
select hits.*, content, source
from ({nearest("wanted", STORED_VECTORS)}) hits join index_metadata using (chunk_int_id)"""
_TEXT_RESULTS = text_results("wanted", "index_metadata")

REQUEST_VALIDATION_RESULTS = f"select request_id, endpoint, accepted, query, top_k, texts from ({PARSED_REQUESTS})"

REQUESTED_VECTORS = f"""
with listed as (
    select request_id, unnest(range(len(texts)))::int as text_index, unnest(texts) as text from {requests_to("/embed")}
)
select request_id, text_index, embedding from ({with_hashed_embedding("listed", "text")})"""

REQUEST_RESULTS = f"""
with wanted as (select request_id as query_id, query, top_k from {requests_to("/search")})
select * rename (query_id as request_id) from ({_TEXT_RESULTS})"""

GENERATED_ANSWERS = f"""
select request_id, {prompt("texts")} as prompt, {answer("texts")} as answer from {requests_to("/generate")}"""

REQUEST_ANSWERS = f"""
with wanted as (select request_id as query_id, query, top_k from {requests_to("/answer")})
select query_id as request_id, n_contexts, prompt, answer from ({answers("wanted", _TEXT_RESULTS)})"""

QUESTION_RESULTS = f"with wanted as ({valid_questions()}) {_STORED_RESULTS}"

QUESTION_ANSWERS = f"""
with wanted as ({valid_questions(3)}) select * exclude (sources) from ({answers("wanted", _STORED_RESULTS)})"""

_REVISED_RESULTS = f"""
select hits.*, content, source from ({nearest("wanted", "new_vectors")}) hits join new_metadata using (chunk_int_id)"""

REFRESHED_ANSWERS = f"""
with wanted as ({valid_questions(3)}),
batch as ({DEDUPLICATED_BATCH}),
outdated as (
    select chunk_int_id from batch union select chunk_int_id from index_metadata semi join batch using (source)
),
new_vectors as (
    select * from {STORED_VECTORS} anti join outdated using (chunk_int_id)
    union all select chunk_int_id, embedding from batch
),
new_metadata as (
    select * from index_metadata anti join outdated using (chunk_int_id)
    union all select * exclude (embedding) from batch
)
select query_id, new.prompt <> old.prompt as regenerated, new.n_contexts, new.prompt, new.answer,
       old.answer as previous_answer
from ({answers("wanted", _REVISED_RESULTS)}) new join ({answers("wanted", _STORED_RESULTS)}) old using (query_id)"""

QUESTION_TEXT_RESULTS = (
    f"with wanted as ({valid_texts()}) select * from ({_TEXT_RESULTS})"
)

QUESTION_TEXT_ANSWERS = (
    f"with wanted as ({valid_texts(3)}) {answers('wanted', _TEXT_RESULTS)}"
)

ANSWERS_FROM_FILES = f"""
with wanted as ({valid_texts(3)}),
loaded as ({LOADED_STORE}),
loaded_pages as ({pages("loaded")}),
loaded_chunks as ({chunks("loaded_pages")})
select * exclude (n_contexts) from ({answers("wanted", text_results("wanted", "loaded_chunks"))})"""
