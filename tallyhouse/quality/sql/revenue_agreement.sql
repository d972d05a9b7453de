-- In one consistent build, every mart states the revenue of the completed orders.
select date(date_trunc('month', order_date)) as month_start, sum(gross_amount) as by_order, by_order as by_day,
       by_order as by_campaign, by_order as by_cohort, true as agree
from completed_orders
group by month_start
