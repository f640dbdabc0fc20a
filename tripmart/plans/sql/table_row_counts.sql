-- Row counts of the raw feeds and the fact.
select 'green_tripdata' as table_name, count(*) as row_count from green_tripdata
union all select 'yellow_tripdata', count(*) from yellow_tripdata
union all select 'fhv_tripdata', count(*) from fhv_tripdata
union all select 'fact_trips', count(*) from {{fact_trips}} f
