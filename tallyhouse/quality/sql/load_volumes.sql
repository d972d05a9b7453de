with stamps(table_name, load_date) as (
    select 'raw_customers', date(_ingested_at) from raw_customers
    union all select 'raw_categories', date(_ingested_at) from raw_categories
    union all select 'raw_products', date(_ingested_at) from raw_products
    union all select 'raw_orders', date(_ingested_at) from raw_orders
    union all select 'raw_order_items', date(_ingested_at) from raw_order_items
    union all select 'raw_payments', date(_ingested_at) from raw_payments
    union all select 'raw_shipments', date(_ingested_at) from raw_shipments
    union all select 'raw_web_sessions', date(_ingested_at) from raw_web_sessions
    union all select 'raw_web_events', date(_ingested_at) from raw_web_events
),
loads as (
    select table_name, load_date, count(*) as size,
           load_date - lag(load_date) over (partition by table_name order by load_date) as pause
    from stamps group by table_name, load_date
),
days as (
    select table_name, date(unnest(generate_series(least(min(load_date), date '2025-05-01'), date '2025-05-01',
                                                   interval 1 day))) as load_date
    from unnest(['raw_customers', 'raw_categories', 'raw_products', 'raw_orders', 'raw_order_items', 'raw_payments',
                 'raw_shipments', 'raw_web_sessions', 'raw_web_events']) sources(table_name)
    left join loads using (table_name) group by table_name
),
latest as (
    select days.*, loads.load_date as earlier_date, size, pause
    from days left join loads on loads.table_name = days.table_name and loads.load_date < days.load_date
    qualify row_number() over (partition by days.table_name, days.load_date order by earlier_date desc) <= 28
),
compared as (
    select table_name, load_date, usual_rows, max(earlier_date) - quantile_disc(-pause, 0.5)::int as due,
           -quantile_disc(-abs(size - usual_rows), 0.5) as spread
    from (select *, -quantile_disc(-size, 0.5) over (partition by table_name, load_date) as usual_rows from latest)
    group by all
)
select table_name, load_date, ifnull(size, 0) as rows_landed, usual_rows,
       case when size is null then if(load_date < due, 'quiet', 'missing') when usual_rows is null then 'first'
            when size < usual_rows - greatest(3 * spread, 2) and size * 1.5 <= usual_rows then 'low'
            when size > usual_rows + greatest(3 * spread, 2) and size >= usual_rows * 1.5 then 'high'
            else 'normal' end as status
from compared left join loads using (table_name, load_date)
