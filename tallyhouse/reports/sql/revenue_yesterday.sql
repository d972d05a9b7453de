select * from fct_revenue_daily where order_date = date '2025-04-30'
