with judged_products as (
    select product_id,
           case when unit_price < 0 or abs(margin_pct) > 1 or count(*) over (partition by sku) > 1 then 'bad_value'
                when category_id not in (select category_id from raw_categories) then 'orphan' end as reason
    from stg_products
),
lone_lines as (
    select order_item_id, order_id,
           case when quantity < 1 then 'bad_value'
                when order_id not in (select order_id from raw_orders) or product.product_id is null then 'orphan'
                when product.reason is not null then 'dependent' end as reason
    from raw_order_items line left join judged_products product on product.product_id = line.product_id
),
judged_orders as (
    select order_id,
           case when grand_total < 0
                     or status not in ('pending', 'paid', 'shipped', 'delivered', 'cancelled', 'refunded') then 'bad_value'
                when order_id in (select order_id from mismatched_order_totals union select order_id from future_orders
                                  union select order_id from fct_orders where abs(gross_margin) > gross_revenue)
                    then 'invariant'
                when customer_id not in (select customer_id from raw_customers) then 'orphan'
                when order_id in (select order_id from lone_lines where reason is not null) then 'dependent' end as reason
    from raw_orders
),
judged_sessions as (
    select session_id,
           if(('add_to_cart' in seen) > ('view_product' in seen) or ('checkout_start' in seen) > ('add_to_cart' in seen)
              or ('purchase' in seen) > ('checkout_start' in seen), 'invariant', null) as reason
    from raw_web_sessions
    left join (select session_id, list(distinct event_name) as seen from raw_web_events group by all) using (session_id)
)
select * from (
    select 'raw_products' as table_name, product_id::text as row_key, reason from judged_products
    union all select 'raw_orders', order_id::text, reason from judged_orders
    union all select 'raw_web_sessions', session_id, reason from judged_sessions
    union all
    select 'raw_order_items', order_item_id::text, ifnull(line.reason, if(parent.reason is null, null, 'dependent'))
    from lone_lines line left join judged_orders parent using (order_id)
    union all
    select source, id::text,
           case when is_bad then 'bad_value' when parent.order_id is null then 'orphan'
                when reason is not null then 'dependent' end
    from (select 'raw_payments' as source, payment_id as id, order_id,
                 payment_status not in ('captured', 'failed', 'refunded') as is_bad from raw_payments
          union all select 'raw_shipments', shipment_id, order_id, false from raw_shipments) child
    left join judged_orders parent on parent.order_id = child.order_id
    union all
    select 'raw_web_events', event_id::text,
           case when event_name not in ('page_view', 'view_product', 'add_to_cart', 'checkout_start', 'purchase')
                    then 'bad_value'
                when parent.session_id is null then 'orphan' when reason is not null then 'dependent' end
    from raw_web_events child left join judged_sessions parent on parent.session_id = child.session_id
)
where reason is not null
