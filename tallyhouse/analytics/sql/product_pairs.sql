with contents as (select distinct order_id, product_id from fct_order_items where is_completed),
     counted as (select *, count(*) over (partition by product_id) as orders from contents)
select a.product_id as product_a, b.product_id as product_b, count(*) as pair_orders, a.orders as orders_a,
       b.orders as orders_b, pair_orders * (select count(distinct order_id)
           from contents) / (orders_a * orders_b) as lift
from counted a join counted b on a.order_id = b.order_id and a.product_id < b.product_id
group by product_a, product_b, orders_a, orders_b
having pair_orders >= 3
