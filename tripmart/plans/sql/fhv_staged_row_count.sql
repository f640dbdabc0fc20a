-- Staged for-hire records.
select count(*) as trips from fhv_tripdata where dispatching_base_num is not null
