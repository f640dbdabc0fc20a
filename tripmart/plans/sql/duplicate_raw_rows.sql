-- Exact copies per feed and file: rows equal in every column.
with g as (select filename, count(*) as n from green_tripdata
  group by VendorID, lpep_pickup_datetime, lpep_dropoff_datetime, store_and_fwd_flag, RatecodeID, PULocationID, DOLocationID, passenger_count, trip_distance, fare_amount, extra, mta_tax, tip_amount, tolls_amount, ehail_fee, improvement_surcharge, total_amount, payment_type, trip_type, congestion_surcharge, filename
  having count(*) > 1),
y as (select filename, count(*) as n from yellow_tripdata
  group by VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, filename
  having count(*) > 1),
f as (select filename, count(*) as n from fhv_tripdata
  group by dispatching_base_num, pickup_datetime, dropOff_datetime, PUlocationID, DOlocationID, SR_Flag, Affiliated_base_number, filename
  having count(*) > 1)
select 'green' as service, filename, count(*) as distinct_rows, sum(n - 1) as extra_rows from g group by filename
union all select 'yellow', filename, count(*), sum(n - 1) from y group by filename
union all select 'fhv', filename, count(*), sum(n - 1) from f group by filename
