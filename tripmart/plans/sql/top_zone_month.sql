-- Highest-revenue green zone-month of 2020.
select pickup_zone, revenue_month, revenue_monthly_total_amount
from {{monthly_zone_revenue}} m
where service_type = 'Green' and revenue_month >= date '2020-01-01' and revenue_month < date '2021-01-01'
order by revenue_monthly_total_amount desc nulls last, pickup_zone asc nulls last, revenue_month asc nulls last
limit 1
