select parent_category_name, sum(line_revenue) as revenue, sum(line_margin) as margin,
       round(margin * 1000000 / nullif(revenue * 100, 0)) / 10000 as margin_pct
from catalogue_sales
where order_date >= date '2025-04-01'
group by parent_category_name
