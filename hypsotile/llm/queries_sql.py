"""DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

NEAREST_EMBEDDINGS = """
with vectors as (
  select vec_id, list_transform(embedding, lambda x: floor(256 * x::double)) as vector
  from embeddings
  where len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored as (
  select q.vec_id as query_id, c.vec_id, list_inner_product(q.vector, c.vector)::bigint as score
  from vectors q join vectors c on q.vec_id <> c.vec_id
  where q.vec_id % 50 = 0
)
select query_id, row_number() over (partition by query_id order by score desc, vec_id)::int as rank,
  vec_id, score
from scored
qualify rank <= 5
"""

ARCHIVED_PAGES = """
with payloads as (
  select page_id, coalesce(html, '') as payload,
    max(page_id) over (partition by coalesce(html, '')) as original
  from pages
)
select page_id, strlen(payload) as payload_bytes,
  array_to_string(list_transform(range(32), lambda i: 'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
    1 + ((('0x' || substr(sha1(payload), 5 * (i // 4) + 1, 5))::int >> (15 - 5 * (i % 4))) & 31)
  ]), '') as payload_digest,
  case when page_id = original then 'response' else 'revisit' end as record_type,
  nullif(original, page_id) as refers_to
from payloads
"""

_LOWERCASE_TEXT_SQL = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

MINHASH_GROUPS = rf"""
with recursive split as (
  select doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+') as words from documents
), shingles as (
  select distinct doc_id, unnest(list_transform(
    range(1, greatest(len(words) - 1, 2)), lambda i: array_to_string(words[i : i + 2], ' ')
  )) as shingle
  from split where len(words) > 0
), sizes as (
  select doc_id, count(shingle) as n from documents left join shingles using (doc_id) group by all
), shared as (
  select a.doc_id as one, b.doc_id as other, count(*) as common
  from shingles a join shingles b using (shingle) group by all
), links as (
  select one, other from shared join sizes a on a.doc_id = one join sizes b on b.doc_id = other
  where 100 * common >= 85 * (a.n + b.n - common)
), reach(doc_id, reached) as (
  select doc_id, doc_id from documents
  union select doc_id, other from reach join links on one = reached
)
select doc_id, n as n_shingles, min(reached) as component_id, doc_id = min(reached) as kept
from reach join sizes using (doc_id) group by doc_id, n
"""

SOURCE_DIVERGENCE = rf"""
with docs as (
  select row_number() over () as doc, coalesce(lang, '') as lang, coalesce(source, '') as source,
    regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') as terms
  from documents
), uses as (
  select doc, lang, source, unnest(terms) as term from docs
), vocabulary as (
  select lang, term, count(*) as lang_n from uses group by all having count(distinct doc) >= 30
), counts as (
  select lang, source, term, lang_n, count(doc) as n
  from (select distinct lang, source from docs) join vocabulary using (lang)
    left join uses using (lang, source, term)
  group by all
), shares as (
  select *, 1 + 1000000000 * (n::hugeint + 5) // sum(n + 5) over own as p,
    1 + 1000000000 * (lang_n::hugeint + 5) // sum(lang_n + 5) over own as q
  from counts window own as (partition by lang, source)
), distances as (
  select lang, a.source, b.source as item, sum(abs(a.p - b.p)) as value
  from shares a join shares b using (lang, term) group by all
), findings as (
  select lang, source, 'pair' as part, item, coalesce(value, 0) as value
  from (select distinct lang, source from docs)
    join (select distinct lang, source as item from docs) using (lang)
    left join distances using (lang, source, item)
  where item <> source
  union all
  select lang, source, 'term', term, p - q from shares where n > 0 and p > q
)
select lang, source, part, item, value::bigint as value,
  row_number() over (partition by lang, source, part order by value desc, item)::int as rank
from findings
qualify part = 'pair' or rank <= 50
"""
