select * exclude (_ingested_at) replace (lower(event_name) as event_name), date(event_ts) as event_date
from raw_web_events
