select order_id, customer_id, order_ts, email is not null as has_profile, email, country, city, marketing_channel,
       is_active
from (select *, (select max(extracted_at) from (select distinct extracted_at from customer_extracts)
                 where extracted_at <= order_ts) as extracted_at
      from raw_orders)
left join (select distinct * from customer_extracts) using (customer_id, extracted_at)
