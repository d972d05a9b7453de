select table_name, result[1] as column_name, result[2] as check_name, ifnull(result[3], 0)::bigint as failures
from (
    select 'raw_customers', unnest([
        ('customer_id', 'unique', len(list_filter(map_values(histogram(customer_id)), lambda n: n > 1))),
        ('customer_id', 'not_null', count(*) - count(customer_id)),
        ('email', 'not_null', count(*) - count(email)),
        ('signup_ts', 'not_null', count(*) - count(signup_ts))
    ]) from raw_customers
    union all
    select 'raw_categories', unnest([
        ('category_id', 'unique', len(list_filter(map_values(histogram(category_id)), lambda n: n > 1))),
        ('category_id', 'not_null', count(*) - count(category_id)),
        ('category_name', 'not_null', count(*) - count(category_name))
    ]) from raw_categories
    union all
    select 'raw_products', unnest([
        ('product_id', 'unique', len(list_filter(map_values(histogram(product_id)), lambda n: n > 1))),
        ('sku', 'unique', len(list_filter(map_values(histogram(sku)), lambda n: n > 1))),
        ('product_id', 'not_null', count(*) - count(product_id)),
        ('sku', 'not_null', count(*) - count(sku)),
        ('unit_price', 'not_null', count(*) - count(unit_price)),
        ('unit_cost', 'not_null', count(*) - count(unit_cost)),
        ('unit_price', 'between', count_if(unit_price < 0))
    ]) from raw_products
    union all
    select 'raw_orders', unnest([
        ('order_id', 'unique', len(list_filter(map_values(histogram(order_id)), lambda n: n > 1))),
        ('order_id', 'not_null', count(*) - count(order_id)),
        ('customer_id', 'not_null', count(*) - count(customer_id)),
        ('order_ts', 'not_null', count(*) - count(order_ts)),
        ('status', 'not_null', count(*) - count(status)),
        ('grand_total', 'not_null', count(*) - count(grand_total)),
        ('customer_id', 'relationships', count_if(customer_id not in (select customer_id from raw_customers))),
        ('status', 'accepted_values',
         count_if(status not in ('pending', 'paid', 'shipped', 'delivered', 'cancelled', 'refunded'))),
        ('grand_total', 'between', count_if(grand_total < 0))
    ]) from raw_orders
    union all
    select 'raw_order_items', unnest([
        ('order_item_id', 'unique', len(list_filter(map_values(histogram(order_item_id)), lambda n: n > 1))),
        ('order_item_id', 'not_null', count(*) - count(order_item_id)),
        ('order_id', 'not_null', count(*) - count(order_id)),
        ('product_id', 'not_null', count(*) - count(product_id)),
        ('quantity', 'not_null', count(*) - count(quantity)),
        ('order_id', 'relationships', count_if(order_id not in (select order_id from raw_orders))),
        ('product_id', 'relationships', count_if(product_id not in (select product_id from raw_products))),
        ('quantity', 'between', count_if(quantity < 1))
    ]) from raw_order_items
    union all
    select 'raw_payments', unnest([
        ('payment_id', 'unique', len(list_filter(map_values(histogram(payment_id)), lambda n: n > 1))),
        ('payment_id', 'not_null', count(*) - count(payment_id)),
        ('order_id', 'not_null', count(*) - count(order_id)),
        ('order_id', 'relationships', count_if(order_id not in (select order_id from raw_orders))),
        ('payment_status', 'accepted_values',
         count_if(payment_status not in ('captured', 'failed', 'refunded')))
    ]) from raw_payments
    union all
    select 'raw_shipments', unnest([
        ('shipment_id', 'unique', len(list_filter(map_values(histogram(shipment_id)), lambda n: n > 1))),
        ('shipment_id', 'not_null', count(*) - count(shipment_id)),
        ('order_id', 'not_null', count(*) - count(order_id)),
        ('order_id', 'relationships', count_if(order_id not in (select order_id from raw_orders)))
    ]) from raw_shipments
    union all
    select 'raw_web_sessions', unnest([
        ('session_id', 'unique', len(list_filter(map_values(histogram(session_id)), lambda n: n > 1))),
        ('session_id', 'not_null', count(*) - count(session_id)),
        ('started_at', 'not_null', count(*) - count(started_at))
    ]) from raw_web_sessions
    union all
    select 'raw_web_events', unnest([
        ('event_id', 'unique', len(list_filter(map_values(histogram(event_id)), lambda n: n > 1))),
        ('event_id', 'not_null', count(*) - count(event_id)),
        ('session_id', 'not_null', count(*) - count(session_id)),
        ('session_id', 'relationships', count_if(session_id not in (select session_id from raw_web_sessions))),
        ('event_name', 'accepted_values',
         count_if(event_name not in ('page_view', 'view_product', 'add_to_cart', 'checkout_start', 'purchase')))
    ]) from raw_web_events
) checked(table_name, result)
