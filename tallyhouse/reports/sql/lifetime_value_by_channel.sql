select acquisition_channel, count(distinct customer_id) as customers,
       count(distinct customer_id) filter (is_completed) as buyers, ifnull(sum(gross_amount), 0) as lifetime_revenue,
       ifnull(sum(items_margin), 0) as lifetime_margin, round(lifetime_revenue * 100 / customers) / 100 as avg_ltv
from stg_customers left join completed_orders using (customer_id)
group by acquisition_channel
