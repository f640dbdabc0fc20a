-- Fact trips whose zone ids have no zone row.
select 'pickup' as side, pickup_location_id as location_id, count(*) as trips from {{fact_trips}} f
where pickup_location_id is not null and pickup_location_id not in (select locationid from taxi_zone_lookup)
group by 2
union all
select 'dropoff', dropoff_location_id, count(*) from {{fact_trips}} f
where dropoff_location_id is not null and dropoff_location_id not in (select locationid from taxi_zone_lookup)
group by 2
