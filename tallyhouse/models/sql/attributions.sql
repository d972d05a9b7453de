-- Campaign totals under both rules: by each order's first purchase event, and by its last.
select touch, order_date, ifnull(utm_source, 'unattributed') as utm_source,
       ifnull(utm_medium, 'unattributed') as utm_medium, ifnull(utm_campaign, 'unattributed') as utm_campaign,
       count(order_id) as orders_count, count(distinct sale.customer_id) as unique_customers,
       sum(gross_amount) as attributed_revenue, sum(items_margin) as attributed_margin
from (select *, unnest(['first', 'last']) as touch, unnest([visits[1], visits[-1]]) as session_id
      from completed_orders
      left join (select order_id, list(session_id order by event_ts, event_id) as visits
                 from stg_web_events semi join raw_web_sessions using (session_id)
                 where event_name = 'purchase'
                 group by all) using (order_id)) sale
left join stg_web_sessions using (session_id)
group by all
