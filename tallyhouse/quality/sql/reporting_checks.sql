select table_name, result[1] as column_name, result[2] as check_name, ifnull(result[3], 0)::bigint as failures
from (
    select 'fct_revenue_daily', unnest([
        ('order_date', 'not_null', count(*) - count(order_date)),
        ('gross_revenue', 'not_null', count(*) - count(gross_revenue)),
        ('gross_revenue', 'between', count_if(gross_revenue < 0)),
        ('margin_pct', 'between', count_if(margin_pct not between -1 and 1))
    ]) from fct_revenue_daily
    union all
    select 'fct_margin_by_category', unnest([
        ('order_date', 'not_null', count(*) - count(order_date)),
        ('parent_category_name', 'not_null', count(*) - count(parent_category_name))
    ]) from fct_margin_by_category
    union all
    select 'fct_payments_summary', unnest([
        ('payment_date', 'not_null', count(*) - count(payment_date)),
        ('capture_rate', 'between', count_if(capture_rate not between 0 and 1))
    ]) from fct_payments_summary
    union all
    select 'fct_customer_cohorts', unnest([
        ('cohort_month', 'not_null', count(*) - count(cohort_month)),
        ('months_since_first_order', 'not_null', count(*) - count(months_since_first_order)),
        ('months_since_first_order', 'between', count_if(months_since_first_order < 0))
    ]) from fct_customer_cohorts
    union all
    select 'dim_customers_rfm', unnest([
        ('customer_id', 'unique', len(list_filter(map_values(histogram(customer_id)), lambda n: n > 1))),
        ('customer_id', 'not_null', count(*) - count(customer_id)),
        ('rfm_segment', 'accepted_values',
         count_if(rfm_segment not in ('Champions', 'Loyal', 'Recent', 'At Risk',
             'Cannot Lose Them', 'Hibernating', 'Needs Attention'))),
        ('r_score', 'between', count_if(r_score not between 1 and 5))
    ]) from dim_customers_rfm
    union all
    select 'fct_funnel_daily', unnest([
        ('session_date', 'not_null', count(*) - count(session_date)),
        ('sessions', 'between', count_if(sessions < 0))
    ]) from fct_funnel_daily
    union all
    select 'fct_channel_attribution', unnest([
        ('order_date', 'not_null', count(*) - count(order_date)),
        ('attributed_revenue', 'not_null', count(*) - count(attributed_revenue))
    ]) from fct_channel_attribution
) checked(table_name, result)
