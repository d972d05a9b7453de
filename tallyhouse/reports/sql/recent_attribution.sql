select utm_source, sum(orders_count)::bigint as orders, sum(attributed_revenue) as revenue,
       round(sum(attributed_margin) * 1000000 / nullif(revenue * 100, 0)) / 10000 as margin_pct
from fct_channel_attribution
where order_date >= date '2025-04-01'
group by utm_source
