-- Rows per feed and file month picked up before or after the file's month.
with r as (
  select 'green' as service, filename, lpep_pickup_datetime as p from green_tripdata
  union all select 'yellow', filename, tpep_pickup_datetime from yellow_tripdata
  union all select 'fhv', filename, pickup_datetime from fhv_tripdata
), m as (
  select service, nullif(regexp_extract(filename, '(\d{4}-\d{2})', 1), '') as file_month,
    strftime(p, '%Y-%m') as pm from r
)
select service, file_month, count(*) as total_rows,
  count(*) filter (where pm < file_month) as early_rows,
  count(*) filter (where pm > file_month) as future_rows,
  count(*) filter (where pm is null) as null_pickup_rows
from m group by 1, 2
