select session_id
from int_session_funnel
where reached_product_view < reached_add_to_cart or reached_add_to_cart < reached_checkout
   or reached_checkout < reached_purchase
