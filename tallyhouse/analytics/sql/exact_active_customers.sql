-- The exact figures that the sketches estimate.
select order_date, order_channel, counts.*
from (select distinct order_date, order_channel from stg_orders where is_completed) today,
     lateral (select count(*) as orders_30d, count(distinct customer_id) as customers_30d
              from stg_orders
              where is_completed and order_channel = today.order_channel
                and order_date between today.order_date - 29 and today.order_date) counts
