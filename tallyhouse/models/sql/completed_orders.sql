select * from int_orders_enriched where is_completed
