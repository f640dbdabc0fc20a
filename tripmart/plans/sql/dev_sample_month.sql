-- Staged trips picked up in January 2019.
select vendor_id, service_type, pickup_location_id, dropoff_location_id, pickup_datetime, dropoff_datetime,
  fare_amount, total_amount, payment_type
from {{union_trip_services}} u
where pickup_datetime >= timestamp '2019-01-01' and pickup_datetime < timestamp '2019-02-01'
