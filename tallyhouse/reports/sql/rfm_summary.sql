select rfm_segment, count(customer_id) as customers, round(sum(monetary) * 100 / customers) / 100 as avg_ltv
from dim_customers_rfm
group by rfm_segment
