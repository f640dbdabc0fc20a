-- Staged code values outside their documented lists.
with u as (select * from {{union_trip_services}} u), c as (
  select 'vendor_id' as column_name, cast(vendor_id as varchar) as value from u where vendor_id not in (1, 2, 4)
  union all select 'rate_code_id', cast(rate_code_id as varchar) from u where rate_code_id not in (1, 2, 3, 4, 5, 6)
  union all select 'payment_type', cast(payment_type as varchar) from u where payment_type not in (1, 2, 3, 4, 5, 6)
  union all select 'trip_type', cast(trip_type as varchar) from u where trip_type not in (1, 2)
  union all select 'store_and_fwd_flag', store_and_fwd_flag from u where store_and_fwd_flag not in ('Y', 'N')
)
select column_name, value, count(*) as rows from c group by 1, 2
