-- Credit-card tip rate per pickup zone and month.
select pickup_location_id, cast(date_trunc('month', pickup_datetime) as date) as month, count(*) as trips,
  cast(sum(tip_amount) as double) / cast(sum(fare_amount) as double) as tip_rate,
  count(*) filter (where tip_amount > 0) / count(*) as tipped_share
from {{fact_trips}} f
where payment_type = 1 and fare_amount > 0
group by 1, 2
