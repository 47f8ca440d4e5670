"""Brute-force DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

TOP_INNER_PRODUCTS = """
with usable as (
    select distinct vec_id, list_transform(embedding, lambda x: floor(256 * x::double)) as vector from embeddings
    where vec_id is not null and list_bool_and(list_transform(embedding, lambda x: coalesce(isfinite(x), false)))
), scored as (
    select asking.vec_id as query_id, found.vec_id, list_inner_product(asking.vector, found.vector)::bigint as score
    from usable asking join usable found on asking.vec_id <> found.vec_id
    where asking.vec_id % 50 = 0
)
select query_id, (row_number() over (partition by query_id order by score desc, vec_id))::int as rank, vec_id, score
from scored qualify rank <= 5
"""

# Explodes each text into one row per byte, encoded as two hex digits.
WITHOUT_REPEATED_BYTES = """
with texts as (
    select doc_id, regexp_extract_all(hex(encode(coalesce(text, ''))), '..') as bytes from documents
), places as (
    select doc_id, unnest(range(len(bytes))) as place, unnest(bytes) as byte from texts
), strings as (
    select *, string_agg(byte, '') over ahead as string from places
    window ahead as (partition by doc_id order by place rows between current row and 99 following)
), starts as (
    select doc_id, place, byte,
        length(string) = 200 and row_number() over (partition by string order by doc_id, place) > 1 as repeats
    from strings
), covered as (
    select *, bool_or(repeats) over (partition by doc_id order by place rows 99 preceding) as removed from starts
), runs as (
    select *, removed and not lag(removed, 1, false) over (partition by doc_id order by place) as opens from covered
)
select doc_id, count(place) as n_bytes, count(*) filter (removed) as n_removed, count(*) filter (opens) as n_spans,
    sha256(unhex(coalesce(string_agg(byte, '' order by place) filter (not removed), ''))) as kept_sha256
from documents left join runs using (doc_id)
group by doc_id
"""
