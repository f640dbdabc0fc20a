-- Monthly trips and revenue between boroughs.
select cast(date_trunc('month', pickup_datetime) as date) as month, service_type, pickup_borough,
  dropoff_borough, count(*) as trips, cast(sum(total_amount) as decimal(38,3)) as revenue,
  cast(sum(trip_distance) as double) / count(trip_distance) as avg_distance
from {{fact_trips}} f group by 1, 2, 3, 4
