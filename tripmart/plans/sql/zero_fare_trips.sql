-- Yellow records with a zero fare.
select count(*) filter (where fare_amount = 0) as zero_fare_count from yellow_tripdata
