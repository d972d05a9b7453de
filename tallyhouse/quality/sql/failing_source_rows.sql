select table_name, column_name, check_name, row_key::text as row_key, bad_value
from (
    select 'raw_orders', 'customer_id', 'relationships', order_id, customer_id::text
    from raw_orders anti join raw_customers using (customer_id)
    union all select 'raw_order_items', 'order_id', 'relationships', order_item_id, order_id::text
    from raw_order_items anti join raw_orders using (order_id)
    union all select 'raw_order_items', 'product_id', 'relationships', order_item_id, product_id::text
    from raw_order_items anti join raw_products using (product_id)
    union all select 'raw_payments', 'order_id', 'relationships', payment_id, order_id::text
    from raw_payments anti join raw_orders using (order_id)
    union all select 'raw_shipments', 'order_id', 'relationships', shipment_id, order_id::text
    from raw_shipments anti join raw_orders using (order_id)
    union all select 'raw_web_events', 'session_id', 'relationships', event_id, session_id
    from raw_web_events anti join raw_web_sessions using (session_id)
    union all select 'raw_orders', 'status', 'accepted_values', order_id, status
    from raw_orders where status not in ('pending', 'paid', 'shipped', 'delivered', 'cancelled', 'refunded')
    union all select 'raw_payments', 'payment_status', 'accepted_values', payment_id, payment_status
    from raw_payments where payment_status not in ('captured', 'failed', 'refunded')
    union all select 'raw_web_events', 'event_name', 'accepted_values', event_id, event_name
    from raw_web_events
    where event_name not in ('page_view', 'view_product', 'add_to_cart', 'checkout_start', 'purchase')
    union all select 'raw_products', 'unit_price', 'between', product_id, unit_price::text
    from raw_products where unit_price < 0
    union all select 'raw_orders', 'grand_total', 'between', order_id, grand_total::text
    from raw_orders where grand_total < 0
    union all select 'raw_order_items', 'quantity', 'between', order_item_id, quantity::text
    from raw_order_items where quantity < 1
) failing(table_name, column_name, check_name, row_key, bad_value)
