-- Monthly trips touching an airport zone, by rate code.
select cast(date_trunc('month', pickup_datetime) as date) as month, service_type, rate_code_id, count(*) as trips,
  cast(sum(fare_amount) as double) / count(fare_amount) as avg_fare,
  cast(sum(trip_distance) as double) / count(trip_distance) as avg_distance
from {{fact_trips}} f
where pickup_location_id in (select locationid from taxi_zone_lookup where service_zone in ('Airports', 'AIR'))
   or dropoff_location_id in (select locationid from taxi_zone_lookup where service_zone in ('Airports', 'AIR'))
group by 1, 2, 3
