select unnest([1, 2, 3, 4, 5]) as stage_order,
       unnest(['sessions', 'product_views', 'add_to_carts', 'checkouts', 'purchases']) as stage,
       unnest([count(*), count(*) filter (reached_product_view), count(*) filter (reached_add_to_cart),
               count(*) filter (reached_checkout), count(*) filter (reached_purchase)]) as session_count
from int_session_funnel
where session_date >= date '2025-04-01'
