-- For each trip, the earliest other trip of its service that starts where and no sooner than it ended.
WITH fact AS (SELECT * FROM {{fact_trips}}),
starts AS (
    SELECT service_type, pickup_location_id AS zone, pickup_datetime AS t, trip_id AS id,
           lead(struct_pack(t := pickup_datetime, id := trip_id)) OVER (PARTITION BY service_type, pickup_location_id ORDER BY pickup_datetime, trip_id) AS following
    FROM fact WHERE pickup_datetime IS NOT NULL
), earliest AS (
    SELECT service_type, zone, t, min_by(struct_pack(t := t, id := id), id) AS one, min_by(following, id) AS two FROM starts GROUP BY ALL
), matched AS (
    SELECT f.*, CASE WHEN e.one.id = f.trip_id THEN e.two ELSE e.one END AS nxt
    FROM fact f ASOF LEFT JOIN earliest e
      ON f.service_type = e.service_type AND f.dropoff_location_id = e.zone AND f.dropoff_datetime <= e.t
)
SELECT trip_id, service_type, dropoff_location_id, dropoff_datetime, nxt.id AS next_trip_id, nxt.t AS next_pickup_datetime,
       floor((epoch_us(nxt.t) - epoch_us(dropoff_datetime)) / 1000000)::BIGINT AS wait_seconds
FROM matched
