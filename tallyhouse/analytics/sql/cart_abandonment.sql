select product_id, sku, count(distinct session_id) filter (event_name = 'view_product') as viewed_sessions,
       count(distinct session_id) filter (event_name = 'add_to_cart') as carted_sessions,
       count(distinct session_id) filter (event_name = 'add_to_cart' and not bought) as abandoned_sessions,
       round(abandoned_sessions * 10000 / nullif(carted_sessions, 0)) / 10000 as abandonment_rate
from raw_products
left join (select *, bool_or(event_name = 'purchase') over (partition by session_id) as bought from stg_web_events)
using (product_id)
group by product_id, sku
