-- Daily trips and fares of the window by service and payment name.
select cast(pickup_datetime as date) as trip_date, taxi_type, payment_type_name as payment_type,
  count(*) as trip_count, cast(sum(cast(fare_amount as decimal(28,10))) as double) as total_fare,
  cast(sum(cast(fare_amount as decimal(28,10))) as double) / count(fare_amount) as avg_fare
from {{stage_interval_trips}} s
group by 1, 2, 3
