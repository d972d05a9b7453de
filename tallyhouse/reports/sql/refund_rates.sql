select date(date_trunc('month', order_date)) as order_month, parent_category_name, sum(line_revenue) as sold,
       sum(if(is_refunded, line_revenue, 0)) as refunded,
       round(refunded * 1000000 / nullif(sold * 100, 0)) / 10000 as refund_rate
from fct_order_items join dim_products using (product_id)
where order_status in ('paid', 'shipped', 'delivered', 'refunded')
group by order_month, parent_category_name
