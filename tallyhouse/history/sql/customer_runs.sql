-- Every customer at every run: the row that the run saw, or null, beside the row of the run before.
select customer_id, extracted_at, profile,
       lag(profile) over (partition by customer_id order by extracted_at) as previous
from (select customer_id, unnest((select list(distinct extracted_at) from customer_extracts)) as extracted_at
      from (select distinct customer_id from customer_extracts))
left join (select distinct customer_id, extracted_at, struct_pack(*columns(* exclude (extracted_at))) as profile
           from customer_extracts) using (customer_id, extracted_at)
