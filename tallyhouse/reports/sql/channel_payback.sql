select *, sum(margin::double / accounts) over (partition by acquisition_channel order by months_since_signup)
          as margin_to_date
from (select acquisition_channel, months_since_signup, count(distinct account.customer_id) as accounts,
             ifnull(sum(items_margin), 0) as margin
      from (select *, unnest(range(date_diff('month', signup_date, date '2025-05-01'))) as months_since_signup
            from stg_customers) account
      left join completed_orders bought
        on bought.customer_id = account.customer_id and order_date < date '2025-05-01'
           and greatest(date_diff('month', signup_date, order_date), 0) = months_since_signup
      group by all)
