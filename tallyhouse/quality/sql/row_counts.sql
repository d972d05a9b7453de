select * exclude (orders), greatest(if(table_name = 'raw_order_items', orders, 0), 1) as least_rows,
       source_rows - model_rows as rows_lost, source_rows < least_rows as is_short
from (
    select 'raw_customers' as table_name, 'dim_customers' as model_name,
           (select count(*) from raw_customers) as source_rows, count(*) as model_rows
    from dim_customers
    union all
    select 'raw_categories', 'stg_categories', (select count(*) from raw_categories), count(*) from stg_categories
    union all
    select 'raw_shipments', 'stg_shipments', (select count(*) from raw_shipments), count(*) from stg_shipments
    union all
    select 'raw_products', 'dim_products', (select count(*) from raw_products), count(*) from dim_products
    union all
    select 'raw_orders', 'fct_orders', (select count(*) from raw_orders), count(*) from fct_orders
    union all
    select 'raw_order_items', 'fct_order_items', (select count(*) from raw_order_items), count(*) from fct_order_items
    union all
    select 'raw_payments', 'fct_payments_summary', (select count(*) from raw_payments),
           coalesce(sum(attempt_count), 0)::bigint
    from fct_payments_summary
    union all
    select 'raw_web_sessions', 'fct_funnel_daily', (select count(*) from raw_web_sessions),
           coalesce(sum(sessions), 0)::bigint
    from fct_funnel_daily
    union all
    select 'raw_web_events', 'int_session_funnel', (select count(*) from raw_web_events),
           coalesce(sum(event_count), 0)::bigint
    from int_session_funnel
), (select count(*) as orders from raw_orders)
