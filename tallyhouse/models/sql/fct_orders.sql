select * exclude (gross_amount, items_margin, captured_at, has_capture, has_failed_attempt, has_refund),
       gross_amount as gross_revenue, items_margin as gross_margin,
       if(items_revenue > 0, round(items_margin * 1000000 / (items_revenue * 100)) / 10000, 0) as margin_pct,
       if(order_date = min(order_date) filter (is_completed) over (partition by customer_id), 'new', 'repeat')
           as customer_order_type
from int_orders_enriched
