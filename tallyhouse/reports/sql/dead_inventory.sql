select sku, product_name, last_sold_at from dim_products where last_sold_at < timestamp '2024-11-02'
