select *, date(date_trunc('month', first_order_date)) as cohort_month,
       date_diff('month', first_order_date, order_date) as months_since_first_order
from stg_orders join int_customer_first_order using (customer_id)
where is_completed
