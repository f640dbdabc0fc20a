-- For-hire trips per dispatching base and pickup month.
select upper(trim(dispatching_base_num)) as base, cast(date_trunc('month', pickup_datetime) as date) as month,
  count(*) as trips, count(*) filter (where SR_Flag = 1) as shared_trips,
  count(*) filter (where PUlocationID is null) as unknown_pickup_zone,
  count(*) filter (where upper(trim(Affiliated_base_number)) is not null
    and upper(trim(Affiliated_base_number)) <> upper(trim(dispatching_base_num))) as affiliated_elsewhere
from fhv_tripdata where dispatching_base_num is not null
group by 1, 2
