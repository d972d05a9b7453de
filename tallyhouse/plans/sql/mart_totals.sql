select 'mart_' || area as schema_name, table_name, row_count, ifnull(total, 0)::decimal(18, 2) as control_total
from (select 'core' as area, 'dim_dates' as table_name, count(*) as row_count,
    sum(day_of_month)::bigint as total from dim_dates
      union all select 'core', 'dim_customers', count(*), sum(lifetime_revenue) from dim_customers
      union all select 'core', 'dim_products', count(*), sum(revenue_lifetime) from dim_products
      union all select 'core', 'fct_orders', count(*), sum(gross_revenue) from fct_orders
      union all select 'core', 'fct_order_items', count(*), sum(line_revenue) from fct_order_items
      union all select 'finance', 'fct_revenue_daily', count(*), sum(gross_revenue) from fct_revenue_daily
      union all select 'finance', 'fct_margin_by_category', count(*), sum(revenue) from fct_margin_by_category
      union all select 'finance', 'fct_payments_summary', count(*), sum(captured_amount) from fct_payments_summary
      union all select 'marketing', 'fct_customer_cohorts', count(*), sum(cohort_revenue) from fct_customer_cohorts
      union all select 'marketing', 'dim_customers_rfm', count(*), sum(monetary) from dim_customers_rfm
      union all select 'marketing', 'fct_funnel_daily', count(*), sum(sessions)::bigint from fct_funnel_daily
      union all select 'marketing', 'fct_channel_attribution', count(*), sum(attributed_revenue)
                from fct_channel_attribution)
