select session_date, count(*) as sessions, count(viewed) as product_views, count(carted) as add_to_carts,
       count(checked_out) as checkouts, count(bought) as purchases,
       avg(epoch_us(bought) - epoch_us(viewed)) / 1e6 as avg_seconds_to_purchase
from stg_web_sessions visit,
     lateral (select min(event_ts) as viewed from stg_web_events
              where session_id = visit.session_id and event_name = 'view_product'),
     lateral (select min(event_ts) as carted from stg_web_events
              where session_id = visit.session_id and event_name = 'add_to_cart' and event_ts >= viewed),
     lateral (select min(event_ts) as checked_out from stg_web_events
              where session_id = visit.session_id and event_name = 'checkout_start' and event_ts >= carted),
     lateral (select min(event_ts) as bought from stg_web_events
              where session_id = visit.session_id and event_name = 'purchase' and event_ts >= checked_out)
group by all
