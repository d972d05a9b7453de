select order_date, order_channel, if(bool_or(early), 'changed', 'added') as difference,
       nullif(count(*) filter (early), 0) as old_orders, count(*) as new_orders,
       sum(gross_amount) filter (early) as old_revenue, sum(gross_amount) as new_revenue
from stg_orders
join (select order_id, _ingested_at < timestamp '2025-04-01' as early from raw_orders) using (order_id)
where is_completed
group by order_date, order_channel
having not bool_and(early)
