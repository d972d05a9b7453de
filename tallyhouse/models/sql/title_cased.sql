-- Every name in the sources beside its title case, decided letter by letter from the character before.
select original,
       coalesce(array_to_string(list_transform(range(1, length(original) + 1), lambda i:
           case when not regexp_matches(original[i], '[\pL\pN]') then original[i]
                when i > 1 and regexp_matches(original[i - 1], '[\pL\pN]') then lower(original[i])
                else upper(original[i]) end), ''), '') as titled
from (select unnest([first_name, last_name, city]) as original from raw_customers
      union select category_name from raw_categories)
where original is not null
