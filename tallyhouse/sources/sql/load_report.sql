select table_name, load_order, count(nulls) as rows_loaded, ifnull(sum(nulls), 0)::bigint as null_cells,
       if(rows_loaded > 0, timestamp '2025-05-01 07:00', null) as loaded_at
from unnest(['raw_customers', 'raw_categories', 'raw_products', 'raw_orders', 'raw_order_items', 'raw_payments',
             'raw_shipments', 'raw_web_sessions', 'raw_web_events']) with ordinality landed(table_name, load_order)
left join (select 1 as load_order, list_sum([*columns(*)]) as nulls
    from (select (columns(*) is null)::int from raw_customers)
           union all select 2, list_sum([*columns(*)]) from (select (columns(*) is null)::int from raw_categories)
           union all select 3, list_sum([*columns(*)]) from (select (columns(*) is null)::int from raw_products)
           union all select 4, list_sum([*columns(*)]) from (select (columns(*) is null)::int from raw_orders)
           union all select 5, list_sum([*columns(*)]) from (select (columns(*) is null)::int from raw_order_items)
           union all select 6, list_sum([*columns(*)]) from (select (columns(*) is null)::int from raw_payments)
           union all select 7, list_sum([*columns(*)]) from (select (columns(*) is null)::int from raw_shipments)
           union all select 8, list_sum([*columns(*)]) from (select (columns(*) is null)::int from raw_web_sessions)
           union all select 9, list_sum([*columns(*)]) from (select (columns(*) is null)::int from raw_web_events))
using (load_order)
group by table_name, load_order
