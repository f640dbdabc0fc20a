-- Stored staged trips after a monthly backfill: equal to one staging run over the period.
with w as (
  select i.*, p.payment_type_name
  from {{ingest_month_range}} i
  left join payment_lookup p on i.payment_type = p.payment_type_id
  where pickup_datetime >= timestamp '2019-01-01' and pickup_datetime < timestamp '2021-01-01'
), r as (
  select *, row_number() over (
    partition by pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id, fare_amount
    order by taxi_type asc nulls last, payment_type_name asc nulls last) as rn
  from w
)
select pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id, fare_amount, taxi_type,
  payment_type_name
from r where rn = 1
