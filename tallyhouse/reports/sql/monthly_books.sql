select *, sum(gross_revenue) over (partition by year(month_start) order by month_start) as revenue_ytd
from (select month_start, count(*) filter (is_completed) as orders_count,
             count(distinct customer_id) filter (is_completed) as unique_customers,
             ifnull(sum(gross_amount) filter (is_completed), 0) as gross_revenue,
             ifnull(sum(discount_amount) filter (is_completed), 0) as discounts,
             ifnull(sum(shipping_amount) filter (is_completed), 0) as shipping,
             ifnull(sum(tax_amount) filter (is_completed), 0) as tax,
             ifnull(sum(items_cost) filter (is_completed), 0) as cost,
             ifnull(sum(items_margin) filter (is_completed), 0) as gross_margin,
             ifnull(sum(gross_amount) filter (is_refunded), 0) as refunded
      from (select *, date(date_trunc('month', order_ts)) as month_start from int_orders_enriched
            union all by name select month_start_date as month_start from dim_dates)
      group by all)
