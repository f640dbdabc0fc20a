-- Raw records breaking each rule, per service and file month.
select service, regexp_extract(filename, '(\d{4}-\d{2})', 1) as file_month, rule, count(*) as rows
from (select service, filename, unnest(reasons) as rule from {{raw_trip_validation}} q)
group by 1, 2, 3
