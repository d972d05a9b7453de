select daily.*, rate, round(revenue_local * rate, 2) as revenue_usd
from (select order_date, upper(currency) as currency, count(*) as orders_count, sum(gross_amount) as revenue_local
      from stg_orders where is_completed group by all) daily,
     lateral (select first(rate order by rate_date desc, rate desc) as rate from currency_rates
              where upper(currency_code) = daily.currency and rate_date <= order_date and rate is not null)
