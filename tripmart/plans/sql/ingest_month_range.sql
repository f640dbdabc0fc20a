-- Every raw green and yellow row of the files of 2019-01 to 2020-12, normalized.
select date_trunc('second', lpep_pickup_datetime) as pickup_datetime,
  date_trunc('second', lpep_dropoff_datetime) as dropoff_datetime,
  cast(PULocationID as bigint) as pickup_location_id, cast(DOLocationID as bigint) as dropoff_location_id,
  cast(fare_amount as double) as fare_amount,
  try_cast(round(try_cast(trim(cast(payment_type as varchar)) as decimal(38,10))) as bigint) as payment_type,
  'green' as taxi_type, regexp_extract(filename, '(\d{4}-\d{2})', 1) as month
from green_tripdata
where regexp_extract(filename, '(\d{4}-\d{2})', 1) between '2019-01' and '2020-12'
union all
select date_trunc('second', tpep_pickup_datetime), date_trunc('second', tpep_dropoff_datetime),
  cast(PULocationID as bigint), cast(DOLocationID as bigint), cast(fare_amount as double),
  cast(payment_type as bigint), 'yellow', regexp_extract(filename, '(\d{4}-\d{2})', 1)
from yellow_tripdata
where regexp_extract(filename, '(\d{4}-\d{2})', 1) between '2019-01' and '2020-12'
