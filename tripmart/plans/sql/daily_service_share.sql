-- Daily green, yellow and for-hire trips with the for-hire share.
with t as (
  select cast(pickup_datetime as date) as trip_date,
    count(*) filter (where taxi_type = 'green') as green_trips,
    count(*) filter (where taxi_type = 'yellow') as yellow_trips
  from {{stage_interval_trips}} s group by 1
), f as (
  select cast(pickup_datetime as date) as trip_date, count(*) as fhv_trips
  from fhv_tripdata
  where dispatching_base_num is not null
    and pickup_datetime >= timestamp '2019-01-01' and pickup_datetime < timestamp '2021-01-01'
  group by 1
)
select coalesce(t.trip_date, f.trip_date) as trip_date, coalesce(green_trips, 0) as green_trips,
  coalesce(yellow_trips, 0) as yellow_trips, coalesce(fhv_trips, 0) as fhv_trips,
  coalesce(fhv_trips, 0) / (coalesce(green_trips, 0) + coalesce(yellow_trips, 0) + coalesce(fhv_trips, 0)) as fhv_share
from t full join f on t.trip_date = f.trip_date
