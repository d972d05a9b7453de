with recursive chains as (
    select category_id as origin, category_id, parent_id, [category_id] as path from raw_categories
    union all
    select origin, above.category_id, above.parent_id, list_append(path, above.category_id)
    from chains join raw_categories above on above.category_id = chains.parent_id
    where not list_contains(path, above.category_id)
),
own as (
    select category_id as origin, ifnull(sum(revenue_lifetime), 0) as own_revenue
    from raw_categories left join dim_products using (category_id)
    group by all
),
roots as (
    select origin, category_id as root_id, len(path) - 1 as depth
    from chains anti join raw_categories above on above.category_id = chains.parent_id
),
subtrees as (
    select category_id as origin, count(*) as subtree_categories, sum(own_revenue) as subtree_revenue
    from chains join own using (origin)
    group by category_id
)
select origin as category_id, root_id, depth, subtree_categories, own_revenue, subtree_revenue
from own join subtrees using (origin) left join roots using (origin)
