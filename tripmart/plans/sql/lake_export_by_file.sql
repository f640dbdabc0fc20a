-- Rows of every raw file of the three feeds.
select filename as source_file, count(*) as rows_in_file from (
  select filename from green_tripdata union all select filename from yellow_tripdata
  union all select filename from fhv_tripdata) group by 1
