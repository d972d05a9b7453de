select suite, count(*) as checks_run, count(*) filter (found > 0) as checks_failed, sum(found)::bigint as failures,
       sum(sum(found)) over () = 0 as publish_allowed
from (select 'source' as suite, failures as found from source_checks
      union all select 'staging', failures from staging_checks
      union all select 'core', failures from core_checks
      union all select 'reporting', failures from reporting_checks
      union all select 'invariants', count(*) from mismatched_order_totals
      union all select 'invariants', count(*) from future_orders
      union all select 'invariants', count(*) from sessions_skipping_a_stage)
group by suite
