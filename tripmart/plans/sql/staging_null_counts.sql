-- NULL counts of required staged columns.
select 'stage_green_trips' as table_name, 'vendor_id' as column_name, count(*) filter (where vendor_id is null) as null_rows, count(*) as rows from {{stage_green_trips}} g
union all select 'stage_green_trips', 'pickup_datetime', count(*) filter (where pickup_datetime is null), count(*) from {{stage_green_trips}} g
union all select 'stage_yellow_trips', 'vendor_id', count(*) filter (where vendor_id is null), count(*) from {{stage_yellow_trips}} y
union all select 'stage_yellow_trips', 'pickup_datetime', count(*) filter (where pickup_datetime is null), count(*) from {{stage_yellow_trips}} y
union all select 'stage_interval_trips', 'pickup_datetime', count(*) filter (where pickup_datetime is null), count(*) from {{stage_interval_trips}} s
