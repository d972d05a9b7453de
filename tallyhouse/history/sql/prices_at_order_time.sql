select order_item_id, order_id, line.product_id, order_ts, line.unit_price as charged_price,
       listed.unit_price as list_price, listed.unit_cost as list_cost, valid_from as version_from,
       charged_price - list_price as price_gap
from raw_order_items line
join raw_orders using (order_id)
left join product_versions listed
  on listed.product_id = line.product_id and valid_from <= order_ts and order_ts < ifnull(valid_to, 'infinity')
qualify row_number() over (partition by order_item_id order by opened_at desc) = 1
