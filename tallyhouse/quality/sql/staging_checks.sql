select table_name, result[1] as column_name, result[2] as check_name, ifnull(result[3], 0)::bigint as failures
from (
    select 'stg_customers', unnest([
        ('customer_id', 'unique', len(list_filter(map_values(histogram(customer_id)), lambda n: n > 1))),
        ('customer_id', 'not_null', count(*) - count(customer_id)),
        ('email', 'not_null', count(*) - count(email)),
        ('signup_date', 'not_null', count(*) - count(signup_date))
    ]) from stg_customers
    union all
    select 'stg_categories', unnest([
        ('category_id', 'unique', len(list_filter(map_values(histogram(category_id)), lambda n: n > 1))),
        ('category_id', 'not_null', count(*) - count(category_id))
    ]) from stg_categories
    union all
    select 'stg_products', unnest([
        ('product_id', 'unique', len(list_filter(map_values(histogram(product_id)), lambda n: n > 1))),
        ('sku', 'unique', len(list_filter(map_values(histogram(sku)), lambda n: n > 1))),
        ('product_id', 'not_null', count(*) - count(product_id)),
        ('sku', 'not_null', count(*) - count(sku)),
        ('unit_price', 'not_null', count(*) - count(unit_price)),
        ('unit_price', 'between', count_if(unit_price < 0)),
        ('margin_pct', 'between', count_if(margin_pct not between -1 and 1))
    ]) from stg_products
    union all
    select 'stg_orders', unnest([
        ('order_id', 'unique', len(list_filter(map_values(histogram(order_id)), lambda n: n > 1))),
        ('order_id', 'not_null', count(*) - count(order_id)),
        ('customer_id', 'not_null', count(*) - count(customer_id)),
        ('gross_amount', 'not_null', count(*) - count(gross_amount)),
        ('customer_id', 'relationships', count_if(customer_id not in (select customer_id from stg_customers))),
        ('gross_amount', 'between', count_if(gross_amount < 0))
    ]) from stg_orders
    union all
    select 'stg_order_items', unnest([
        ('order_item_id', 'unique', len(list_filter(map_values(histogram(order_item_id)), lambda n: n > 1))),
        ('order_item_id', 'not_null', count(*) - count(order_item_id)),
        ('order_id', 'not_null', count(*) - count(order_id)),
        ('product_id', 'not_null', count(*) - count(product_id)),
        ('order_id', 'relationships', count_if(order_id not in (select order_id from stg_orders))),
        ('product_id', 'relationships', count_if(product_id not in (select product_id from stg_products))),
        ('quantity', 'between', count_if(quantity < 1))
    ]) from stg_order_items
    union all
    select 'stg_payments', unnest([
        ('payment_id', 'unique', len(list_filter(map_values(histogram(payment_id)), lambda n: n > 1))),
        ('payment_id', 'not_null', count(*) - count(payment_id)),
        ('order_id', 'relationships', count_if(order_id not in (select order_id from stg_orders)))
    ]) from stg_payments
    union all
    select 'stg_shipments', unnest([
        ('shipment_id', 'unique', len(list_filter(map_values(histogram(shipment_id)), lambda n: n > 1))),
        ('shipment_id', 'not_null', count(*) - count(shipment_id))
    ]) from stg_shipments
    union all
    select 'stg_web_sessions', unnest([
        ('session_id', 'unique', len(list_filter(map_values(histogram(session_id)), lambda n: n > 1))),
        ('session_id', 'not_null', count(*) - count(session_id))
    ]) from stg_web_sessions
    union all
    select 'stg_web_events', unnest([
        ('event_id', 'unique', len(list_filter(map_values(histogram(event_id)), lambda n: n > 1))),
        ('event_id', 'not_null', count(*) - count(event_id)),
        ('session_id', 'relationships', count_if(session_id not in (select session_id from stg_web_sessions)))
    ]) from stg_web_events
    union all
    select 'int_orders_enriched', unnest([
        ('order_id', 'unique', len(list_filter(map_values(histogram(order_id)), lambda n: n > 1))),
        ('order_id', 'not_null', count(*) - count(order_id))
    ]) from int_orders_enriched
    union all
    select 'int_customer_first_order', unnest([
        ('customer_id', 'unique', len(list_filter(map_values(histogram(customer_id)), lambda n: n > 1))),
        ('customer_id', 'not_null', count(*) - count(customer_id)),
        ('first_order_date', 'not_null', count(*) - count(first_order_date))
    ]) from int_customer_first_order
    union all
    select 'int_session_funnel', unnest([
        ('session_id', 'unique', len(list_filter(map_values(histogram(session_id)), lambda n: n > 1))),
        ('session_id', 'not_null', count(*) - count(session_id))
    ]) from int_session_funnel
    union all
    select 'currency_rates', unnest([
        ('currency_code', 'not_null', count(*) - count(currency_code)),
        ('rate', 'not_null', count(*) - count(rate)),
        ('rate', 'between', count_if(rate < 0))
    ]) from currency_rates
) checked(table_name, result)
