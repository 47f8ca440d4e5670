"""Shared fragments for the reference SQL. They deliberately favor simplicity over speed and reuse no job code.

Functions accept tables as names or parenthesized subqueries and return a SQL query or expression.
"""

WHITESPACE_CHARS = r"\t-\r\x1c-\x1f\x85\p{Z}"


def split_words(text: str) -> str:
    return f"regexp_extract_all({text}, '[^{WHITESPACE_CHARS}]+')"


def join_words(word_list: str) -> str:
    return f"array_to_string({word_list}, ' ')"


def is_valid_vector(vector: str) -> str:
    return f"coalesce(len({vector}) = 384 and len(list_filter({vector}, lambda x: isfinite(x))) = 384, false)"


def distance(left: str, right: str) -> str:
    return f"list_sum(list_transform(list_zip({left}, {right}), lambda z: (z[1]::double - z[2]::double) ** 2))"


def int_id(text: str) -> str:
    unsigned = f"('0x' || sha256({text})[:16])::ubigint::hugeint"
    sign_bit = "(1::hugeint << 63)"
    return f"(({unsigned} + {sign_bit}) % (2 * {sign_bit}) - {sign_bit})::bigint"


CHUNK_ID = (
    "sha256(concat_ws(':', sha256(source), page_num, chunk_index, sha256(content)))"
)
NORMALIZED_QUESTION = join_words(split_words("lower(query)"))


def utc_day(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))::date"


def documents(files: str) -> str:
    return f"""
    select path[7:] as source, content from {files}
    where regexp_full_match(path, '/data/[^/._][^/]*\\.pdf') and octet_length(content) > 0"""


def split_documents(files: str) -> str:
    """Split documents into pages, with null for invalid UTF-8. Casting a blob to text escapes its form feeds."""
    return rf"""
    select source, pages,
           coalesce(list_position(list_transform(pages, lambda p: p is null), true) - 1, len(pages)) as good
    from (select source, list_transform(string_split(content::varchar, '\x0C'), lambda p: try(decode(p::blob))) as pages
          from ({documents(files)}))"""


def pages(files: str) -> str:
    return f"""
    select source, unnest(range(1, good + 1))::int as page_num, unnest(pages[:good]) as text
    from ({split_documents(files)})"""


def chunks(page_table: str, size: int = 200, overlap: int = 50) -> str:
    window_text = join_words(f"w[i + 1:i + {size}]")
    return f"""
    select {CHUNK_ID} as chunk_id, {int_id("chunk_id")} as chunk_int_id, source, page_num, chunk_index, content
    from (select source, page_num, unnest(range(len(windows)))::int as chunk_index, unnest(windows) as content
          from (select source, page_num,
                       list_transform(range(0, len(w), {size - overlap}), lambda i: {window_text}) as windows
                from (select source, page_num, {split_words("text")} as w from {page_table})))"""


def with_hashed_embedding(table: str, text_col: str) -> str:
    """Add an ``embedding`` column computed from ``text_col`` by feature hashing."""
    return f"""
    with given as materialized (select * from {table}),
    hashes as (
        select text, ('0x' || md5(unnest(list_distinct({split_words("text")})))[:8])::bigint as h
        from (select distinct {text_col} as text from given)
    ),
    sums as (select text, h % 384 as slot, sum(if(h >= 2147483648, -1, 1))::double as total from hashes group by all),
    sparse as (
        select text, map(list(slot), list(total)) as slots, greatest(sqrt(sum(total * total)), 1) as norm
        from sums group by text
    )
    select given.*, list_transform(range(384), lambda i: coalesce(slots[i] / norm, 0)::float) as embedding
    from given left join sparse on sparse.text = given.{text_col}"""


def valid_questions(default_top_k: int = 5) -> str:
    return f"""
    select query_id, asked_at, query, coalesce(top_k, {default_top_k}) as top_k, embedding from questions
    where query is not null and coalesce(top_k, 1) >= 1 and {is_valid_vector("embedding")}"""


def valid_texts(default_top_k: int = 5) -> str:
    return f"""
    select query_id, query, coalesce(top_k, {default_top_k}) as top_k from questions
    where query is not null and coalesce(top_k, 1) >= 1"""


def score_all_pairs(
    queries: str, corpus: str, decimals: int | None = None, where: str = "true"
) -> str:
    """Cross join the queries with the corpus and score each pair by squared L2 distance."""
    score = distance("q.embedding", "c.embedding")
    if decimals:
        # Add an epsilon so exact decimal halves round up even if the floating-point sum is slightly too low.
        score = f"round({score} + 1e-14, {decimals})"
    return f"""
    select q.query_id, q.top_k, c.* exclude (embedding), {score} as score
    from {queries} q, {corpus} c where {where}"""


def best(scored_pairs: str, max_rank: str = "top_k", ties: str = "chunk_int_id") -> str:
    return f"""
    select query_id, rank, * exclude (query_id, rank, top_k)
    from (select *, row_number() over (partition by query_id order by score, {ties})::int as rank from ({scored_pairs}))
    where rank <= {max_rank}"""


def nearest(
    queries: str, corpus: str, max_rank: str = "top_k", decimals: int | None = None
) -> str:
    return best(score_all_pairs(queries, corpus, decimals), max_rank)


def text_results(queries: str, chunk_table: str) -> str:
    """Rank passages for each (query_id, query, top_k) row, embedding both queries and chunks from their text."""
    return f"""
    with passages as materialized (select chunk_int_id, content, source from {chunk_table}),
    asked as materialized ({with_hashed_embedding(queries, "query")}),
    vectors as materialized (select chunk_int_id, embedding from ({with_hashed_embedding("passages", "content")}))
    select hits.*, content, source
    from ({nearest("asked", "vectors", decimals=6)}) hits join passages using (chunk_int_id)"""


def context_block(contexts: str) -> str:
    return f"array_to_string(list_transform({contexts}, lambda c: '- ' || c), chr(10))"


def prompt(contexts: str) -> str:
    return rf"""e'Answer the question based on the context below.\n\nContext:\n' || {context_block(contexts)}
        || e'\n\nQuestion: ' || query || e'\nAnswer:'"""


def answer(contexts: str) -> str:
    first_line = f"split_part({contexts}[1], chr(10), 1)"
    return f"coalesce({join_words(split_words(first_line) + '[:256]')}, '')"


def answers(queries: str, results: str) -> str:
    """Build one (query_id, n_contexts, sources, prompt, answer) row per query from its ranked results."""
    return f"""
    select query_id, len(contexts)::int as n_contexts, sources,
           {prompt("contexts")} as prompt, {answer("contexts")} as answer
    from (select query_id, query, coalesce(contexts, []) as contexts, coalesce(sources, []) as sources
          from {queries} left join (
              select query_id, list(content order by rank) as contexts, list(source order by rank) as sources
              from ({results}) group by query_id
          ) using (query_id))"""


DISTINCT_PAGES = "(select distinct * from doc_pages)"
DISTINCT_HITS = "(select distinct * from hit_log)"
DOCUMENT_PAGES = (
    "(select 'doc-' || doc_id || '.txt' as source, 1 as page_num, text from documents)"
)
VALID_QUESTIONS = f"({valid_questions()})"
STORED_VECTORS = f"(select * from index_vectors where {is_valid_vector('embedding')})"
LIVE_CHUNKS = f"(select * from index_metadata join (select distinct * from {STORED_VECTORS}) using (chunk_int_id))"
LIVE_VECTORS = f"(select chunk_int_id, embedding from {LIVE_CHUNKS})"

DEDUPLICATED_BATCH = f"""
select * from embedded_chunks where {is_valid_vector("embedding")}
qualify row_number() over (partition by chunk_int_id order by chunk_id) = 1"""

LOADED_STORE = """
select path, coalesce(new.content, old.content) as content,
       case when new.content is null then 'kept' when old.content is null then 'added' else 'replaced' end as action
from stored_files old full join (
    select '/data/' || path[7:] as path, content from drop_files where regexp_full_match(path, '/drop/([^/.][^/]*)?')
) new using (path)"""

LATEST_UPLOADS = """
select '/data/' || filename as path, upload_seq, content from uploads where filename <> ''
qualify row_number() over (partition by filename order by upload_seq desc) = 1"""

UPLOADED_STORE = f"""
select path, upload_seq, coalesce(new.content, old.content) as content
from stored_files old full join ({LATEST_UPLOADS}) new using (path)"""

# DuckDB's JSON parser accepts trailing commas, NaN and infinities, so check for them outside string literals.
PARSED_REQUESTS = r"""
with objects as (
    select *, case when json_valid(body)
                    and not regexp_matches(regexp_replace(body, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf')
                   then body end as doc,
           if(endpoint = '/embed', '$.texts', '$.retrieved_contexts') as list_path
    from (select distinct * from api_requests)
), fields as (
    select request_id, received_at, client_id, endpoint,
           case when json_type(doc, '$.query') = 'VARCHAR' then doc ->> '$.query' end as text,
           case when json_type(doc, '$.top_k') is null then if(endpoint = '/search', 5, 3)
                when json_type(doc, '$.top_k') in ('UBIGINT', 'BIGINT', 'DOUBLE')
                  or regexp_full_match(doc ->> '$.top_k', '[0-9]+') then try_cast(doc ->> '$.top_k' as double) end as k,
           case when json_type(doc, list_path) = 'ARRAY'
                 and len(list_filter(json_type(doc -> list_path, '$[*]'), lambda t: t <> 'VARCHAR')) = 0
                then (doc -> list_path) ->> '$[*]' end as strings
    from objects
)
select request_id, received_at, client_id, endpoint,
       coalesce(case when endpoint = '/embed' then strings is not null
                     when endpoint = '/generate' then strings is not null and text is not null
                     when endpoint in ('/search', '/answer')
                     then text is not null and k = floor(k) and k between 1 and 2147483647 end, false) as accepted,
       case when accepted and endpoint <> '/embed' then text end as query,
       case when accepted and endpoint in ('/search', '/answer') then try_cast(k as int) end as top_k,
       case when accepted and endpoint in ('/embed', '/generate') then strings end as texts
from fields"""


def requests_to(*endpoints: str) -> str:
    return f"(select * from ({PARSED_REQUESTS}) where accepted and endpoint in ({', '.join(map(repr, endpoints))}))"
