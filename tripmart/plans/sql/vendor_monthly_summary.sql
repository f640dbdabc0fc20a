-- Per vendor, month and service: trips, revenue, mean duration, share running backwards.
select f.vendor_id, v.vendor_name, cast(date_trunc('month', pickup_datetime) as date) as month, service_type,
  count(*) as trips, cast(sum(total_amount) as decimal(38,3)) as revenue,
  cast(sum(trip_duration_minutes) as double) / count(trip_duration_minutes) as avg_duration_minutes,
  count(*) filter (where trip_duration_minutes < 0) / count(*) as negative_duration_share
from {{fact_trips}} f left join {{dim_vendors}} v on f.vendor_id = v.vendor_id
group by 1, 2, 3, 4
