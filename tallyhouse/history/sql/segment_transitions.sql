with standings as (
    select account.customer_id, signup_ts, moment, max(order_ts) as latest,
           case when latest is null then 'never_purchased' when latest + interval 30 day >= moment then 'active'
                when latest + interval 90 day >= moment then 'at_risk' else 'churned' end as segment
    from (select *, unnest(generate_series(timestamp '2023-01-01', timestamp '2025-05-01', interval 1 month)) as moment
          from raw_customers) account
    left join stg_orders sale on sale.customer_id = account.customer_id and is_completed and order_ts < moment
    group by account.customer_id, signup_ts, moment
)
select date(opening.moment) as month_start, opening.segment as from_segment, closing.segment as to_segment,
       count(*) as customers
from standings opening
join standings closing
  on closing.customer_id = opening.customer_id and closing.moment = opening.moment + interval 1 month
where closing.signup_ts < closing.moment
group by all
