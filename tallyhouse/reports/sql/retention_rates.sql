select cohort_month, months_since_first_order, active_customers, cohort_size,
       round(active_customers * 10000 / cohort_size) / 10000 as retention_rate
from fct_customer_cohorts
join (select cohort_month, count(distinct customer_id) as cohort_size from cohort_orders group by all)
using (cohort_month)
