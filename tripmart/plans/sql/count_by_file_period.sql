-- Raw rows by the year-month and the year written in the file name.
with p as (
  select 'green' as service, regexp_extract(filename, '(\d{4}-\d{2})', 1) as ym from green_tripdata
  union all select 'yellow', regexp_extract(filename, '(\d{4}-\d{2})', 1) from yellow_tripdata
  union all select 'fhv', regexp_extract(filename, '(\d{4}-\d{2})', 1) from fhv_tripdata
), q as (select service, nullif(ym, '') as ym from p)
select service, 'month' as grain, ym as period, count(*) as rows from q group by 1, 3
union all
select service, 'year', substr(ym, 1, 4), count(*) from q group by 1, 3
