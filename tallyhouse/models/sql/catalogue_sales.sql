-- The lines of completed orders whose product is in the catalogue.
select line.*, sku, product_name, parent_category_name
from fct_order_items line join dim_products using (product_id)
where is_completed
