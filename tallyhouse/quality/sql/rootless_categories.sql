with recursive ancestry(category_id, ancestor_id) as (
    select category_id, parent_id from raw_categories
    union
    select ancestry.category_id, above.parent_id from ancestry join raw_categories above on above.category_id = ancestor_id
)
select category_id, parent_id,
       case when parent_id not in (select category_id from raw_categories) then 'unknown_parent'
            when category_id in (select category_id from ancestry where ancestor_id = category_id) then 'in_loop'
            else 'broken_ancestor' end as finding,
       (select count(*) from raw_products where category_id = category.category_id) as products
from raw_categories category
where category_id not in (select category_id from ancestry where ancestor_id is null)
