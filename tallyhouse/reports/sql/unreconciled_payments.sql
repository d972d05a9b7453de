select order_id, amount_due, count(payment_id) as capture_count, ifnull(sum(amount), 0) as captured_amount,
       captured_amount - amount_due as difference,
       case when not on_file then 'unknown_order' when capture_count = 0 then 'unpaid'
            when difference < 0 then 'underpaid' else 'overpaid' end as finding
from (select order_id, gross_amount as amount_due, true as on_file from stg_orders where is_completed
      union select order_id, 0, false from stg_payments anti join raw_orders using (order_id) where is_captured)
left join (select * from stg_payments where is_captured) using (order_id)
group by order_id, amount_due, on_file
having abs(difference) > 0.02
