select date(date_trunc('month', order_ts)) as order_month, order_channel, count(*) as orders_count,
       count(*) - count(shipped_at) as unshipped_orders,
       avg(epoch_us(shipped_at) - epoch_us(order_ts)) / 86400e6 as avg_days_to_ship,
       avg(transit_days) as avg_transit_days,
       count(*) filter (shipped_at > order_ts + interval 3 day) as slow_to_ship,
       count(*) filter (transit_days > 7) as slow_in_transit
from completed_orders
group by all
