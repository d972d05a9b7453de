select order_id, subtotal_amount, items_revenue, abs(ifnull(items_revenue, 0) - subtotal_amount) as diff
from int_orders_enriched
where diff > 0.02
