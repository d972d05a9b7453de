select *, (select bool_and(publish_allowed) from gate_summary) as gate_passed
from (select schema_name, table_name, row_count from mart_totals
      union all select 'raw', table_name, row_count from freshness
      union all select 'staging', 'currency_rates', count(*) from currency_rates
      union all select 'snapshots', 'scd2_customers', count(*) from raw_customers
      union all select 'snapshots', 'scd2_products', count(*) from raw_products)
