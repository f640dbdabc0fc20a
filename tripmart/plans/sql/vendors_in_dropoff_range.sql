-- Distinct yellow vendors with a dropoff between two midnights, both included.
select distinct VendorID from yellow_tripdata
where tpep_dropoff_datetime between timestamp '2020-03-01 00:00:00' and timestamp '2020-03-15 00:00:00'
