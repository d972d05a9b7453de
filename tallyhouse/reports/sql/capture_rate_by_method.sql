select payment_method, count(*) as attempt_count, count(*) filter (is_captured) as captured_count,
       count(*) filter (is_failed) as failed_count, count(*) filter (is_refunded) as refunded_count,
       sum(amount * is_captured::int) as captured_amount,
       round(captured_count * 10000 / attempt_count) / 10000 as capture_rate
from stg_payments
group by payment_method
