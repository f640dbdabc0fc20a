-- Rows and columns loaded per feed.
select 'green_tripdata' as table_name, count(*) as row_count, 21 as column_count from green_tripdata
union all select 'yellow_tripdata', count(*), 19 from yellow_tripdata
union all select 'fhv_tripdata', count(*), 8 from fhv_tripdata
