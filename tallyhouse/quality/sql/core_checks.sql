select table_name, result[1] as column_name, result[2] as check_name, ifnull(result[3], 0)::bigint as failures
from (
    select 'dim_dates', unnest([
        ('date_day', 'unique', len(list_filter(map_values(histogram(date_day)), lambda n: n > 1))),
        ('date_day', 'not_null', count(*) - count(date_day))
    ]) from dim_dates
    union all
    select 'dim_customers', unnest([
        ('customer_id', 'unique', len(list_filter(map_values(histogram(customer_id)), lambda n: n > 1))),
        ('customer_id', 'not_null', count(*) - count(customer_id)),
        ('email', 'not_null', count(*) - count(email)),
        ('customer_segment', 'accepted_values',
         count_if(customer_segment not in ('active', 'at_risk', 'churned', 'never_purchased'))),
        ('lifetime_revenue', 'between', count_if(lifetime_revenue < 0))
    ]) from dim_customers
    union all
    select 'dim_products', unnest([
        ('product_id', 'unique', len(list_filter(map_values(histogram(product_id)), lambda n: n > 1))),
        ('sku', 'unique', len(list_filter(map_values(histogram(sku)), lambda n: n > 1))),
        ('product_id', 'not_null', count(*) - count(product_id)),
        ('sku', 'not_null', count(*) - count(sku)),
        ('product_velocity', 'accepted_values',
         count_if(product_velocity not in ('fast_mover', 'slow_mover', 'dead_inventory', 'never_sold')))
    ]) from dim_products
    union all
    select 'fct_orders', unnest([
        ('order_id', 'unique', len(list_filter(map_values(histogram(order_id)), lambda n: n > 1))),
        ('order_id', 'not_null', count(*) - count(order_id)),
        ('customer_id', 'not_null', count(*) - count(customer_id)),
        ('gross_revenue', 'not_null', count(*) - count(gross_revenue)),
        ('customer_id', 'relationships', count_if(customer_id not in (select customer_id from dim_customers))),
        ('customer_order_type', 'accepted_values',
         count_if(customer_order_type not in ('new', 'repeat'))),
        ('gross_revenue', 'between', count_if(gross_revenue < 0))
    ]) from fct_orders
    union all
    select 'fct_order_items', unnest([
        ('order_item_id', 'unique', len(list_filter(map_values(histogram(order_item_id)), lambda n: n > 1))),
        ('order_item_id', 'not_null', count(*) - count(order_item_id)),
        ('order_id', 'relationships', count_if(order_id not in (select order_id from fct_orders))),
        ('product_id', 'relationships', count_if(product_id not in (select product_id from dim_products)))
    ]) from fct_order_items
) checked(table_name, result)
