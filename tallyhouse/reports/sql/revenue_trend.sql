select order_date, revenue, avg(revenue) over seven as ma7, margin, avg(margin) over seven as margin_ma7
from (select order_date, sum(gross_amount) as revenue, sum(items_margin) as margin
      from completed_orders where order_date >= date '2025-01-31' group by all)
window seven as (order by order_date rows between 6 preceding and current row)
