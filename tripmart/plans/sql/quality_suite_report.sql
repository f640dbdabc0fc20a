-- The declared checks over the built warehouse: failing rows (distinct repeated values for uniqueness).
select table_name, check_name, column_name, failures, case when failures = 0 then 'pass' else 'fail' end as status
from (
select 'stage_green_trips' as table_name, 'not_null' as check_name, 'vendor_id' as column_name, (select count(*) from {{stage_green_trips}} x where vendor_id is null) as failures
union all
select 'stage_green_trips' as table_name, 'not_null' as check_name, 'pickup_datetime' as column_name, (select count(*) from {{stage_green_trips}} x where pickup_datetime is null) as failures
union all
select 'stage_yellow_trips' as table_name, 'not_null' as check_name, 'vendor_id' as column_name, (select count(*) from {{stage_yellow_trips}} x where vendor_id is null) as failures
union all
select 'stage_yellow_trips' as table_name, 'not_null' as check_name, 'pickup_datetime' as column_name, (select count(*) from {{stage_yellow_trips}} x where pickup_datetime is null) as failures
union all
select 'clean_trips' as table_name, 'unique' as check_name, 'trip_id' as column_name, (select count(*) from (select trip_id from {{clean_trips}} x where trip_id is not null group by trip_id having count(*) > 1)) as failures
union all
select 'clean_trips' as table_name, 'not_null' as check_name, 'trip_id' as column_name, (select count(*) from {{clean_trips}} x where trip_id is null) as failures
union all
select 'clean_trips' as table_name, 'not_null' as check_name, 'vendor_id' as column_name, (select count(*) from {{clean_trips}} x where vendor_id is null) as failures
union all
select 'clean_trips' as table_name, 'not_null' as check_name, 'service_type' as column_name, (select count(*) from {{clean_trips}} x where service_type is null) as failures
union all
select 'clean_trips' as table_name, 'not_null' as check_name, 'pickup_datetime' as column_name, (select count(*) from {{clean_trips}} x where pickup_datetime is null) as failures
union all
select 'clean_trips' as table_name, 'not_null' as check_name, 'total_amount' as column_name, (select count(*) from {{clean_trips}} x where total_amount is null) as failures
union all
select 'clean_trips' as table_name, 'accepted_values' as check_name, 'service_type' as column_name, (select count(*) from {{clean_trips}} x where service_type is not null and service_type not in ('Green', 'Yellow')) as failures
union all
select 'fact_trips' as table_name, 'unique' as check_name, 'trip_id' as column_name, (select count(*) from (select trip_id from {{fact_trips}} x where trip_id is not null group by trip_id having count(*) > 1)) as failures
union all
select 'fact_trips' as table_name, 'not_null' as check_name, 'trip_id' as column_name, (select count(*) from {{fact_trips}} x where trip_id is null) as failures
union all
select 'fact_trips' as table_name, 'not_null' as check_name, 'vendor_id' as column_name, (select count(*) from {{fact_trips}} x where vendor_id is null) as failures
union all
select 'fact_trips' as table_name, 'not_null' as check_name, 'service_type' as column_name, (select count(*) from {{fact_trips}} x where service_type is null) as failures
union all
select 'fact_trips' as table_name, 'not_null' as check_name, 'pickup_datetime' as column_name, (select count(*) from {{fact_trips}} x where pickup_datetime is null) as failures
union all
select 'fact_trips' as table_name, 'not_null' as check_name, 'total_amount' as column_name, (select count(*) from {{fact_trips}} x where total_amount is null) as failures
union all
select 'fact_trips' as table_name, 'accepted_values' as check_name, 'service_type' as column_name, (select count(*) from {{fact_trips}} x where service_type is not null and service_type not in ('Green', 'Yellow')) as failures
union all
select 'fact_trips' as table_name, 'relationships' as check_name, 'pickup_location_id' as column_name, (select count(*) from {{fact_trips}} x where pickup_location_id is not null and pickup_location_id not in (select location_id from {{dim_zones}} p where location_id is not null)) as failures
union all
select 'fact_trips' as table_name, 'relationships' as check_name, 'dropoff_location_id' as column_name, (select count(*) from {{fact_trips}} x where dropoff_location_id is not null and dropoff_location_id not in (select location_id from {{dim_zones}} p where location_id is not null)) as failures
union all
select 'dim_zones' as table_name, 'unique' as check_name, 'location_id' as column_name, (select count(*) from (select location_id from {{dim_zones}} x where location_id is not null group by location_id having count(*) > 1)) as failures
union all
select 'dim_zones' as table_name, 'not_null' as check_name, 'location_id' as column_name, (select count(*) from {{dim_zones}} x where location_id is null) as failures
union all
select 'dim_vendors' as table_name, 'unique' as check_name, 'vendor_id' as column_name, (select count(*) from (select vendor_id from {{dim_vendors}} x where vendor_id is not null group by vendor_id having count(*) > 1)) as failures
union all
select 'dim_vendors' as table_name, 'not_null' as check_name, 'vendor_id' as column_name, (select count(*) from {{dim_vendors}} x where vendor_id is null) as failures
union all
select 'monthly_zone_revenue' as table_name, 'unique_combination' as check_name, 'pickup_zone,revenue_month,service_type' as column_name, (select count(*) from (select pickup_zone, revenue_month, service_type from {{monthly_zone_revenue}} x where pickup_zone is not null and revenue_month is not null and service_type is not null group by pickup_zone, revenue_month, service_type having count(*) > 1)) as failures
union all
select 'monthly_zone_revenue' as table_name, 'not_null' as check_name, 'pickup_zone' as column_name, (select count(*) from {{monthly_zone_revenue}} x where pickup_zone is null) as failures
union all
select 'monthly_zone_revenue' as table_name, 'not_null' as check_name, 'revenue_month' as column_name, (select count(*) from {{monthly_zone_revenue}} x where revenue_month is null) as failures
union all
select 'monthly_zone_revenue' as table_name, 'not_null' as check_name, 'service_type' as column_name, (select count(*) from {{monthly_zone_revenue}} x where service_type is null) as failures
union all
select 'monthly_zone_revenue' as table_name, 'not_null' as check_name, 'revenue_monthly_total_amount' as column_name, (select count(*) from {{monthly_zone_revenue}} x where revenue_monthly_total_amount is null) as failures
union all
select 'monthly_zone_revenue' as table_name, 'not_null' as check_name, 'total_monthly_trips' as column_name, (select count(*) from {{monthly_zone_revenue}} x where total_monthly_trips is null) as failures
union all
select 'monthly_zone_revenue' as table_name, 'accepted_values' as check_name, 'service_type' as column_name, (select count(*) from {{monthly_zone_revenue}} x where service_type is not null and service_type not in ('Green', 'Yellow')) as failures
) c
