select sku, product_name, parent_category_name, sum(quantity)::bigint as units_sold, sum(line_revenue) as revenue,
       sum(line_margin) as margin
from catalogue_sales
where order_date >= date '2025-04-01'
group by product_id, sku, product_name, parent_category_name
qualify row_number() over (order by -revenue, sku) <= 25
