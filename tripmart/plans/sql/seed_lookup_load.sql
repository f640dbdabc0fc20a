-- Seed rows by id.
select 'taxi_zone_lookup' as seed_name, locationid as id from taxi_zone_lookup
union all select 'payment_type_lookup', payment_type from payment_type_lookup
union all select 'payment_lookup', payment_type_id from payment_lookup
