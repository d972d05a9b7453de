select unnest(arg_max_null(profile, extracted_at)), any_value(inserted) as inserted_at,
       max(extracted_at) filter (differs) as changed_at,
       count(*) filter (differs and extracted_at > inserted) as update_count
from (select *, profile is distinct from previous as differs,
             max(extracted_at) filter (previous is null) over (partition by customer_id) as inserted
      from customer_runs)
group by customer_id
having arg_max_null(profile, extracted_at) is not null
