-- Zone revenue beside the previous calendar month's.
select c.pickup_zone, c.service_type, c.revenue_month, c.revenue_monthly_total_amount as total,
  p.revenue_monthly_total_amount as prior_total,
  cast(c.revenue_monthly_total_amount - p.revenue_monthly_total_amount as decimal(38,3)) as change,
  case when p.revenue_monthly_total_amount <> 0 then
    cast(c.revenue_monthly_total_amount - p.revenue_monthly_total_amount as double)
    / cast(p.revenue_monthly_total_amount as double) end as change_ratio
from {{monthly_zone_revenue}} c
left join {{monthly_zone_revenue}} p
  on p.pickup_zone = c.pickup_zone and p.service_type = c.service_type
  and p.revenue_month = cast(c.revenue_month - interval 1 month as date)
