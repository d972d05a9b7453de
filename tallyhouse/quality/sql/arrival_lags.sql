with lags(table_name, lag_days) as (
    select 'raw_orders', date(_ingested_at) - date(order_ts) from raw_orders
    union all select 'raw_payments', date(_ingested_at) - date(paid_at) from raw_payments
    union all select 'raw_shipments', date(_ingested_at) - date(ifnull(delivered_at, shipped_at)) from raw_shipments
    union all select 'raw_web_sessions', date(_ingested_at) - date(started_at) from raw_web_sessions
    union all select 'raw_web_events', date(_ingested_at) - date(event_ts) from raw_web_events
),
counted as (select table_name, lag_days, count(*) as row_count from lags where lag_days is not null group by all)
select *, round(sum(row_count) over (partition by table_name order by lag_days) * 10000
                / sum(row_count) over (partition by table_name)) / 10000 as share_landed
from counted
