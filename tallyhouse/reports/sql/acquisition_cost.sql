with won as (
    select customer_id, signup_date, ifnull(nullif(lower(trim(acquisition_channel, ' ')), ''), 'unknown') as channel
    from stg_customers where signup_date < date '2025-05-01'
),
booked as (
    select ifnull(nullif(lower(trim(marketing_channel, ' ')), ''), 'unknown') as channel, sum(amount) as amount
    from marketing_spend where spend_date < date '2025-05-01' group by all
),
earned as (
    select channel, age, sum(ifnull(sum(items_margin), 0)::double / count(distinct account.customer_id))
                             over (partition by channel order by age) as margin_to_date
    from (select *, unnest(range(date_diff('month', signup_date, date '2025-05-01'))) as age from won) account
    left join completed_orders bought
      on bought.customer_id = account.customer_id and order_date < date '2025-05-01'
         and greatest(date_diff('month', signup_date, order_date), 0) = age
    group by channel, age
),
costs as (
    select channel, ifnull(size, 0) as accounts, ifnull(amount, 0) as spend, round(spend * 100 / size) / 100 as cost_per_account
    from (select channel, count(*) as size from won group by all) full join booked using (channel)
)
select channel as acquisition_channel, accounts, spend, cost_per_account,
       (select min(age) from earned where channel = costs.channel and round(margin_to_date, 6) >= cost_per_account)
           as payback_month
from costs
