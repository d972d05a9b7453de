select category_id, category_name, parent_id
from raw_categories category
where not exists (select 1 from raw_categories where parent_id = category.category_id)
