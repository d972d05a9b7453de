with views as (
    select customer_id, landed_before, max(order_ts) as latest, sum(grand_total) as revenue,
           case when latest >= timestamp '2025-03-02' then 'active'
                when latest >= timestamp '2025-01-01' then 'at_risk' else 'churned' end as segment
    from (select *, unnest([timestamp '2025-04-01', 'infinity']) as landed_before from raw_orders)
    where lower(status) in ('paid', 'shipped', 'delivered') and order_ts < timestamp '2025-04-01'
      and _ingested_at < landed_before
    group by customer_id, landed_before
)
select distinct account.customer_id, country, marketing_channel,
       ifnull(known.segment, 'never_purchased') as segment_known, ifnull(known.revenue, 0) as revenue_known,
       ifnull(later.segment, 'never_purchased') as segment_restated, ifnull(later.revenue, 0) as revenue_restated
from customer_extracts account
left join views known on known.customer_id = account.customer_id and isfinite(known.landed_before)
left join views later on later.customer_id = account.customer_id and isinf(later.landed_before)
where extracted_at = (select max(extracted_at) from customer_extracts where extracted_at <= timestamp '2025-04-01')
