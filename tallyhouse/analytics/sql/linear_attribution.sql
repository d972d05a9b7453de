select order_month, utm_source, fsum(credit) as credited_orders, fsum(credit * gross_amount) as credited_revenue
from (select date(date_trunc('month', order_ts)) as order_month, ifnull(utm_source, 'unattributed') as utm_source,
             gross_amount, 1 / count(*) over (partition by order_id) as credit
      from stg_orders sale
      left join stg_web_sessions visit
        on visit.customer_id = sale.customer_id and started_at between order_ts - interval 30 day and order_ts
      where is_completed)
group by all
