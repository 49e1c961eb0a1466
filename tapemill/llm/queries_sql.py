"""DuckDB equivalents of the corpus queries that can be fully expressed in SQL. Each reads the ``documents`` view."""

EXACT_DUPLICATE_GROUPS = r"""
with texts as (select doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') as text from documents)
select doc_id, min(doc_id) over (partition by text) as keep_id, count(*) over (partition by text) as group_size,
    row_number() over (partition by text order by doc_id nulls last) = 1 as kept, sha256(text) as text_sha256
from texts
"""

REPEATED_PASSAGE_CUTS = r"""
with texts as materialized (
    select row_number() over () as row_no, doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') as words
    from documents
), placed as (
    select row_no, len(words) as n_words, unnest(range(len(words))) as place, unnest(words) as word from texts
), windows as (
    select *, string_agg(word, ' ') over (
        partition by row_no order by place rows between current row and 34 following) as passage
    from placed
), judged as (
    select row_no, place, word, place + 35 <= n_words and count(*) over (partition by passage) > 1 as repeats
    from windows
), covered as (
    select *, bool_or(repeats) over (partition by row_no order by place rows 34 preceding) as removed from judged
)
select doc_id, len(words) as n_words, coalesce(n_removed, 0) as n_removed, sha256(coalesce(rest, '')) as kept_sha256
from texts left join (
    select row_no, count(*) filter (removed) as n_removed,
        string_agg(word, ' ' order by place) filter (not removed) as rest
    from covered group by row_no
) using (row_no)
"""
