-- The twenty earliest records of each taxi feed.
(select 'green' as service, lpep_pickup_datetime as pickup_datetime, lpep_dropoff_datetime as dropoff_datetime,
  PULocationID, DOLocationID, fare_amount, total_amount, filename
from green_tripdata order by all nulls last limit 20)
union all
(select 'yellow' as service, tpep_pickup_datetime as pickup_datetime, tpep_dropoff_datetime as dropoff_datetime,
  PULocationID, DOLocationID, fare_amount, total_amount, filename
from yellow_tripdata order by all nulls last limit 20)
