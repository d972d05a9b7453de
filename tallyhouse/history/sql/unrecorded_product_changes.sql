with sides as (
    select 'recorded' as side, * exclude (version_id, opened_at, valid_from, valid_to)
    from product_versions where valid_to is null
    union all
    select 'source', * exclude (_ingested_at) from raw_products
),
cells as (
    select side, product_id, updated_at,
           unnest(['sku', 'product_name', 'category_id', 'unit_price', 'unit_cost', 'is_active', 'created_at'])
               as column_name,
           unnest([sku, product_name, category_id::text, unit_price::text, unit_cost::text, is_active::text,
                   created_at::text]) as value
    from sides
)
select product_id, recorded.updated_at, column_name, recorded.value as recorded_value, source.value as source_value
from cells recorded join cells source using (product_id, column_name)
where recorded.side = 'recorded' and source.side = 'source' and source.updated_at <= recorded.updated_at
  and source.value is distinct from recorded.value
