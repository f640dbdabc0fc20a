-- Negative money and non-positive distance or passengers in the fact.
with f as (select * from {{fact_trips}} f)
select 'fare_amount' as column_name, 'non_negative' as rule, count(*) filter (where fare_amount < 0) as violations from f
union all select 'extra', 'non_negative', count(*) filter (where extra < 0) from f
union all select 'mta_tax', 'non_negative', count(*) filter (where mta_tax < 0) from f
union all select 'tip_amount', 'non_negative', count(*) filter (where tip_amount < 0) from f
union all select 'tolls_amount', 'non_negative', count(*) filter (where tolls_amount < 0) from f
union all select 'ehail_fee', 'non_negative', count(*) filter (where ehail_fee < 0) from f
union all select 'improvement_surcharge', 'non_negative', count(*) filter (where improvement_surcharge < 0) from f
union all select 'total_amount', 'non_negative', count(*) filter (where total_amount < 0) from f
union all select 'trip_distance', 'positive', count(*) filter (where trip_distance <= 0) from f
union all select 'passenger_count', 'positive', count(*) filter (where passenger_count <= 0) from f
