-- Runs of busy or quiet hours of each pickup zone in 2019 and 2020.
WITH trips AS (
    SELECT pickup_location_id AS z, date_trunc('hour', pickup_datetime) AS h FROM {{fact_trips}}
    WHERE pickup_datetime >= TIMESTAMP '2019-01-01' AND pickup_datetime < TIMESTAMP '2021-01-01'
), hours AS (
    SELECT z, h::TIMESTAMP AS h FROM (SELECT DISTINCT z FROM trips),
         (SELECT unnest(range(TIMESTAMP '2019-01-01', TIMESTAMP '2021-01-01', INTERVAL 1 HOUR)) AS h)
), counted AS (SELECT z, h, count(*) AS n FROM trips GROUP BY z, h),
filled AS (
    SELECT hours.z, hours.h, coalesce(n, 0) AS n FROM hours LEFT JOIN counted ON counted.z IS NOT DISTINCT FROM hours.z AND counted.h = hours.h
), judged AS (SELECT *, n * 17544 > sum(n) OVER (PARTITION BY z) AS busy FROM filled),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY z ORDER BY h) - row_number() OVER (PARTITION BY z, busy ORDER BY h) AS spell FROM judged
)
SELECT z AS pickup_location_id, min(h) AS spell_start, CASE WHEN busy THEN 'busy' ELSE 'quiet' END AS activity, count(*) AS hours, sum(n) AS trips
FROM numbered GROUP BY z, busy, spell
