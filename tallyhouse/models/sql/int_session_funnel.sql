select visit.* exclude (ended_at),
       'page_view' in seen as reached_page_view, 'view_product' in seen as reached_product_view,
       'add_to_cart' in seen as reached_add_to_cart, 'checkout_start' in seen as reached_checkout,
       'purchase' in seen as reached_purchase, event_count, purchase_order_id
from stg_web_sessions visit,
     lateral (select ifnull(list(distinct event_name), []) as seen, count(*) as event_count,
                     max(order_id) filter (event_name = 'purchase') as purchase_order_id
              from stg_web_events where session_id = visit.session_id)
