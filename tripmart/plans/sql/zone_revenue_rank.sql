-- Top five zones by revenue per service and month.
select service_type, revenue_month, zone_rank, pickup_zone, revenue_monthly_total_amount from (
  select *, cast(row_number() over (partition by service_type, revenue_month
    order by revenue_monthly_total_amount desc nulls last, pickup_zone asc nulls last) as integer) as zone_rank
  from {{monthly_zone_revenue}} m
) where zone_rank <= 5
