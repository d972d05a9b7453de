select unnest(profile), md5(customer_id || '|' || extracted_at) as version_id, extracted_at as updated_at,
       extracted_at as valid_from, valid_to
from (select *, lead(extracted_at) over (partition by customer_id order by extracted_at) as valid_to
      from customer_runs
      where profile.email is distinct from previous.email
         or profile.first_name is distinct from previous.first_name
         or profile.last_name is distinct from previous.last_name
         or profile.country is distinct from previous.country
         or profile.city is distinct from previous.city
         or profile.marketing_channel is distinct from previous.marketing_channel
         or profile.is_active is distinct from previous.is_active)
where profile is not null
