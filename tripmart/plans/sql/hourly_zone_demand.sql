-- Fact trips per pickup zone, service, date and hour.
select pickup_location_id, service_type, cast(pickup_datetime as date) as pickup_date,
  cast(hour(pickup_datetime) as integer) as pickup_hour, count(*) as trips,
  cast(sum(fare_amount) as decimal(38,3)) as total_fare
from {{fact_trips}} f group by 1, 2, 3, 4
