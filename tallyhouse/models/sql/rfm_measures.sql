select customer_id, email, cohort_month, acquisition_channel,
       date_diff('day', last_order_ts, timestamp '2025-05-01') as recency_days,
       lifetime_orders as frequency, lifetime_revenue as monetary
from dim_customers
where last_order_ts is not null
