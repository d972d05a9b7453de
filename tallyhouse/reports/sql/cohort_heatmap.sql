select cohort_month, nullif(columns('^m\d'), 0)
from (pivot (select distinct cohort_month, customer_id,
                    'm' || if(months_since_first_order < 28, months_since_first_order::text, '28_plus') as cell
             from cohort_orders)
      on cell in ('m0', 'm1', 'm2', 'm3', 'm4', 'm5', 'm6', 'm7', 'm8', 'm9', 'm10', 'm11', 'm12', 'm13', 'm14',
                  'm15', 'm16', 'm17', 'm18', 'm19', 'm20', 'm21', 'm22', 'm23', 'm24', 'm25', 'm26', 'm27', 'm28_plus')
      using count(customer_id) group by cohort_month)
