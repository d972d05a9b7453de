with recursive keyed as (
    select customer_id, nullif(lower(trim(columns(['email', 'first_name', 'last_name', 'city']), ' ')), '')
    from raw_customers
),
matches as (
    select a.customer_id as one, b.customer_id as other from keyed a join keyed b using (email)
    union select a.customer_id, b.customer_id from keyed a join keyed b using (first_name, last_name, city)
),
reach as (
    select customer_id, customer_id as account from raw_customers
    union select customer_id, other from reach join matches on one = account
)
select customer_id, min(account) as person_id, count(*) as accounts, ifnull(sum(spend), 0) as person_revenue
from reach
left join (select customer_id as account, sum(gross_amount) as spend from stg_orders where is_completed group by all)
using (account)
group by all
