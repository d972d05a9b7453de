select * from dim_customers_rfm
where r_score <= 2 and f_score <= 2 and m_score >= 4
qualify row_number() over (order by -monetary, customer_id) <= 50
