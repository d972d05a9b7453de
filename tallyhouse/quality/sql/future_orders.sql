select order_id, order_ts from raw_orders where order_ts > timestamp '2025-05-02 07:00'
