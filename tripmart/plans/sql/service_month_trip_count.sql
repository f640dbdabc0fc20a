-- Green fact trips picked up in October 2019.
select count(*) as trips from {{fact_trips}} f
where service_type = 'Green' and year(pickup_datetime) = 2019 and month(pickup_datetime) = 10
