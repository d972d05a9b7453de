select *, (epoch_us(timestamp '2025-05-01 07:00') - epoch_us(last_loaded_at)) / 3600e6 as age_hours,
       case when row_count = 0 or age_hours > 48 then 'error' when age_hours > 24 then 'warn' else 'pass' end as status
from (select 'raw_customers' as table_name, count(*) as row_count,
    max(_ingested_at) as last_loaded_at from raw_customers
      union all select 'raw_categories', count(*), max(_ingested_at) from raw_categories
      union all select 'raw_products', count(*), max(_ingested_at) from raw_products
      union all select 'raw_orders', count(*), max(_ingested_at) from raw_orders
      union all select 'raw_order_items', count(*), max(_ingested_at) from raw_order_items
      union all select 'raw_payments', count(*), max(_ingested_at) from raw_payments
      union all select 'raw_shipments', count(*), max(_ingested_at) from raw_shipments
      union all select 'raw_web_sessions', count(*), max(_ingested_at) from raw_web_sessions
      union all select 'raw_web_events', count(*), max(_ingested_at) from raw_web_events)
