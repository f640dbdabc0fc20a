-- Payment description shares per service and month.
with a as (
  select cast(date_trunc('month', pickup_datetime) as date) as month, service_type,
    payment_type_description, count(*) as trips, cast(sum(fare_amount) as decimal(38,3)) as fare
  from {{fact_trips}} f group by 1, 2, 3
)
select month, service_type, payment_type_description, trips,
  trips / sum(trips) over (partition by month, service_type) as trip_share, fare
from a
