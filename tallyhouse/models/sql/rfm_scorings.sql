-- Every buyer twice: scored with 1 as the best quintile, and with 5.
select *, concat(r_score, f_score, m_score)::int as rfm_score,
       case when r_score = 3 then 'Needs Attention'
            when r_score > 3 then if(f_score < 3, 'Recent', if(least(f_score, m_score) > 3, 'Champions', 'Loyal'))
            else if(f_score > 2, 'At Risk', if(m_score > 3, 'Cannot Lose Them', 'Hibernating')) end as rfm_segment
from (select * exclude (r, f, m), if(best = 1, r, 6 - r) as r_score, if(best = 1, f, 6 - f) as f_score,
             if(best = 1, m, 6 - m) as m_score
      from (select *, ntile(5) over (order by recency_days, customer_id) as r,
                   ntile(5) over (order by -frequency, customer_id) as f,
                   ntile(5) over (order by -monetary, customer_id) as m, unnest([1, 5]) as best
            from rfm_measures))
