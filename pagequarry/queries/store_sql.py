"""Reference SQL for the queries in ``queries.store``."""

from pagequarry.queries.shared_sql import LOADED_STORE, UPLOADED_STORE

_DIGEST_COLUMNS = "octet_length(content) as length, sha256(content) as sha256"

STORE_AFTER_LOAD = f"select path, {_DIGEST_COLUMNS}, action from ({LOADED_STORE})"

STORE_AFTER_UPLOADS = (
    f"select path, upload_seq, {_DIGEST_COLUMNS} from ({UPLOADED_STORE})"
)

UPLOAD_RECEIPTS = "select distinct upload_seq, filename, '/data/' || filename as path from uploads where filename <> ''"

STORE_LISTING = """
select path, string_split(path, '/')[-1] as source, octet_length(content) as length, modified_at,
       case when path <> '/data/' || source then 'nested'
            when source[1] in ('.', '_') then 'hidden'
            when not ends_with(source, '.pdf') then 'not_pdf'
            when length = 0 then 'empty'
            else 'ready' end as status
from stored_files"""

UPLOAD_HISTORY = """
with writes as (
    select upload_seq, '/data/' || nullif(filename, '') as path, content from (select distinct * from uploads)
), ordered as (
    select *, lag(content) over byname as previous, lead(upload_seq) over byname is null as is_last
    from writes window byname as (partition by path order by upload_seq)
)
select upload_seq, path,
       case when path is null then 'rejected'
            when coalesce(previous, stored_files.content) is null then 'created'
            when coalesce(previous, stored_files.content) = ordered.content then 'unchanged'
            else 'replaced' end as outcome,
       path is not null and is_last as is_current
from ordered left join stored_files using (path)"""
