with recursive worded as (
    select doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) as words
    from documents
), placed as (
    select doc_id, len(words) as length, generate_subscripts(words, 1) as place, unnest(words) as word from worded
), shingled as (
    select distinct doc_id,
        string_agg(word, ' ') over (partition by doc_id order by place rows between current row and 4 following) as shingle
    from placed
    qualify place <= greatest(length - 4, 1)
), sized as (
    select doc_id, count(shingle) as n_shingles from documents left join shingled using (doc_id) group by doc_id
), overlapping as (
    select a.doc_id as one, b.doc_id as other, count(*) as shared
    from shingled a join shingled b on a.shingle = b.shingle and a.doc_id != b.doc_id
    group by all
), linked as (
    select one, other
    from overlapping join sized a on a.doc_id = one join sized b on b.doc_id = other
    where 100 * shared >= 75 * (a.n_shingles + b.n_shingles - shared)
), reached(doc_id, other) as (
    select doc_id, doc_id from documents
    union
    select reached.doc_id, linked.other from reached join linked on reached.other = linked.one
)
select doc_id, n_shingles, min(other) as component_id, min(other) = doc_id as kept
from sized join reached using (doc_id)
group by doc_id, n_shingles
