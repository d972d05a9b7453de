select order_id, customer_id, order_channel, gross_amount as gross_revenue,
       if(shipped_at is null, 'not_shipped', 'in_transit') as stuck_at, ifnull(shipped_at, order_ts) as waiting_since,
       (epoch_us(timestamp '2025-05-01 07:00') - epoch_us(due)) / 86400e6 as days_overdue
from (select *, ifnull(shipped_at + interval 7 day, order_ts + interval 3 day) as due
      from (select * replace (if(shipped_at <= timestamp '2025-05-01 07:00', shipped_at, null) as shipped_at,
                              if(delivered_at <= timestamp '2025-05-01 07:00', delivered_at, null) as delivered_at)
            from completed_orders))
where delivered_at is null and due < timestamp '2025-05-01 07:00'
