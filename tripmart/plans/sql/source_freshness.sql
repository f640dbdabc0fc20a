-- Age of each taxi feed's latest pickup at 2021-01-02 against 24 h and 48 h.
with m as (
  select 'green' as feed, max(lpep_pickup_datetime) as latest_pickup from green_tripdata
  union all select 'yellow', max(tpep_pickup_datetime) from yellow_tripdata
), a as (
  select feed, latest_pickup,
    cast(trunc(epoch(timestamp '2021-01-02 00:00:00' - latest_pickup) / 3600) as bigint) as age_hours from m
)
select feed, latest_pickup, age_hours,
  case when age_hours is null then 'error' when age_hours <= 24 then 'pass' when age_hours <= 48 then 'warn'
    else 'error' end as status
from a
