select * exclude (orphans), ifnull(len(orphans), 0) as orphan_rows, ifnull(list_unique(orphans), 0) as missing_keys,
       round(orphan_rows * 10000 / nullif(linked_rows, 0)) / 10000 as orphan_share
from (
    select 'raw_orders', 'customer_id', 'raw_customers', true, count(customer_id),
           list(customer_id::text) filter (customer_id is not null
               and customer_id not in (select customer_id from raw_customers))
    from raw_orders
    union all
    select 'raw_order_items', 'order_id', 'raw_orders', true, count(order_id),
           list(order_id::text) filter (order_id is not null
               and order_id not in (select order_id from raw_orders))
    from raw_order_items
    union all
    select 'raw_order_items', 'product_id', 'raw_products', true, count(product_id),
           list(product_id::text) filter (product_id is not null
               and product_id not in (select product_id from raw_products))
    from raw_order_items
    union all
    select 'raw_payments', 'order_id', 'raw_orders', true, count(order_id),
           list(order_id::text) filter (order_id is not null
               and order_id not in (select order_id from raw_orders))
    from raw_payments
    union all
    select 'raw_shipments', 'order_id', 'raw_orders', true, count(order_id),
           list(order_id::text) filter (order_id is not null
               and order_id not in (select order_id from raw_orders))
    from raw_shipments
    union all
    select 'raw_web_events', 'session_id', 'raw_web_sessions', true, count(session_id),
           list(session_id::text) filter (session_id is not null
               and session_id not in (select session_id from raw_web_sessions))
    from raw_web_events
    union all
    select 'raw_products', 'category_id', 'raw_categories', false, count(category_id),
           list(category_id::text) filter (category_id is not null
               and category_id not in (select category_id from raw_categories))
    from raw_products
    union all
    select 'raw_web_sessions', 'customer_id', 'raw_customers', false, count(customer_id),
           list(customer_id::text) filter (customer_id is not null
               and customer_id not in (select customer_id from raw_customers))
    from raw_web_sessions
    union all
    select 'raw_web_events', 'product_id', 'raw_products', false, count(product_id),
           list(product_id::text) filter (product_id is not null
               and product_id not in (select product_id from raw_products))
    from raw_web_events
    union all
    select 'raw_web_events', 'order_id', 'raw_orders', false, count(order_id),
           list(order_id::text) filter (order_id is not null
               and order_id not in (select order_id from raw_orders))
    from raw_web_events
    union all
    select 'raw_categories', 'parent_id', 'raw_categories', false, count(parent_id),
           list(parent_id::text) filter (parent_id is not null
               and parent_id not in (select category_id from raw_categories))
    from raw_categories
) links(table_name, column_name, parent_table, is_gated, linked_rows, orphans)
