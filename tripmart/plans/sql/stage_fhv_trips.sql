-- For-hire records with a dispatching base, typed.
select dispatching_base_num, pickup_datetime, dropOff_datetime as dropoff_datetime,
  cast(PUlocationID as integer) as pickup_location_id, cast(DOlocationID as integer) as dropoff_location_id,
  cast(SR_Flag as integer) as sr_flag, Affiliated_base_number as affiliated_base_number
from fhv_tripdata where dispatching_base_num is not null
