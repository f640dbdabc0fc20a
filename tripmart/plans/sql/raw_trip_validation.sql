-- Raw green and yellow records that break at least one rule, with the sorted rules.
with g as (
  select 'green' as service, filename, lpep_pickup_datetime as pickup_datetime, fare_amount, list_sort(list_filter([
    case when VendorID is null then 'vendor_missing' end,
    case when lpep_pickup_datetime is null then 'pickup_missing' end,
    case when lpep_dropoff_datetime < lpep_pickup_datetime then 'dropoff_before_pickup' end,
    case when strftime(lpep_pickup_datetime, '%Y-%m') <> regexp_extract(filename, '(\d{4}-\d{2})', 1) then 'pickup_outside_file_month' end,
    case when PULocationID not in (select locationid from taxi_zone_lookup)
      or DOLocationID not in (select locationid from taxi_zone_lookup) then 'unknown_zone' end,
    case when fare_amount < 0 then 'negative_fare' end,
    case when try_cast(trim(cast(RatecodeID as varchar)) as decimal(38,10)) is null
      or try_cast(trim(cast(payment_type as varchar)) as decimal(38,10)) is null
      or try_cast(trim(cast(trip_type as varchar)) as decimal(38,10)) is null then 'bad_code' end
  ], lambda x: x is not null)) as reasons
  from green_tripdata
), y as (
  select 'yellow' as service, filename, tpep_pickup_datetime, fare_amount, list_sort(list_filter([
    case when VendorID is null then 'vendor_missing' end,
    case when tpep_pickup_datetime is null then 'pickup_missing' end,
    case when tpep_dropoff_datetime < tpep_pickup_datetime then 'dropoff_before_pickup' end,
    case when strftime(tpep_pickup_datetime, '%Y-%m') <> regexp_extract(filename, '(\d{4}-\d{2})', 1) then 'pickup_outside_file_month' end,
    case when PULocationID not in (select locationid from taxi_zone_lookup)
      or DOLocationID not in (select locationid from taxi_zone_lookup) then 'unknown_zone' end,
    case when fare_amount < 0 then 'negative_fare' end
  ], lambda x: x is not null)) as reasons
  from yellow_tripdata
)
select * from g where len(reasons) > 0
union all select * from y where len(reasons) > 0
