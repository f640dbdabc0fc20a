-- The yellow feed with the calendar date of its dropoff.
select VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, fare_amount, filename,
  cast(tpep_dropoff_datetime as date) as dropoff_date
from yellow_tripdata
