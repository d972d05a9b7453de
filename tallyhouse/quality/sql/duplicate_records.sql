select table_name, list_min(ids) as first_id, list_max(ids) as last_id, len(ids) as copies
from (select 'raw_customers' as table_name, list(customer_id) as ids from stg_customers group by email
      union all select 'raw_payments', list(payment_id) from stg_payments where is_captured
                group by order_id, payment_method, amount, paid_at
      union all select 'raw_shipments', list(shipment_id) from raw_shipments where tracking_no is not null
                group by order_id, tracking_no
      union all select 'raw_web_events', list(event_id) from stg_web_events
                group by session_id, event_ts, event_name, product_id, order_id)
where len(ids) > 1
