-- Trip keys with more than one staged row.
select vendor_id, pickup_datetime, pickup_location_id, service_type, count(*) as occurrences,
  count(distinct dropoff_datetime) as distinct_dropoffs
from {{union_trip_services}} u
group by vendor_id, pickup_datetime, pickup_location_id, service_type
having count(*) > 1
