-- Walks through the runs one by one, carrying each product's open version along.
with recursive runs as (
    select extracted_at, row_number() over (order by extracted_at) as run
    from (select distinct extracted_at from product_extracts)
),
seen as (select distinct * from product_extracts join runs using (extracted_at)),
standing as (
    select product_id, run, extracted_at as opened_at, updated_at as valid_from
    from seen anti join seen earlier on earlier.product_id = seen.product_id and earlier.run = seen.run - 1
    union all
    select seen.product_id, seen.run, if(updated_at > valid_from, extracted_at, opened_at),
        greatest(updated_at, valid_from)
    from standing join seen on seen.product_id = standing.product_id and seen.run = standing.run + 1
),
spans as (select product_id, opened_at, valid_from, max(run) + 1 as run from standing group by all)
select opener.* exclude (extracted_at, run), md5(spans.product_id || '|' || spans.opened_at) as version_id,
       spans.opened_at, spans.valid_from, ifnull(successor.valid_from, runs.extracted_at) as valid_to
from spans
join seen opener on opener.product_id = spans.product_id and opener.extracted_at = spans.opened_at
left join standing successor on successor.product_id = spans.product_id and successor.run = spans.run
left join runs on runs.run = spans.run
