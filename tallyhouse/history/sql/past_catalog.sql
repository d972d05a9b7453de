select product_id, sku, unit_price as price_then, unit_cost as cost_then, valid_from as version_from,
       (select unit_price from product_versions where product_id = past.product_id and valid_to is null) as price_now
from product_versions past
where valid_from <= timestamp '2024-08-15' and timestamp '2024-08-15' < ifnull(valid_to, 'infinity')
qualify row_number() over (partition by product_id order by opened_at desc) = 1
