-- Stations that reported in the seven days up to each day, counted from the readings.
WITH r AS (
    SELECT tbin_utc, station_id, status, bikes, capacity FROM station_snapshots
    UNION ALL SELECT tbin_utc, station_id, status, bikes, capacity FROM live_readings
),
s AS (
    SELECT CAST(make_timestamp(tbin_utc // 1000) AS DATE) AS day, station_id,
        bool_or(coalesce(status = 'OK' AND (bikes = 0 OR (capacity > 0 AND bikes >= capacity)), false)) AS troubled
    FROM r WHERE tbin_utc IS NOT NULL GROUP BY ALL
),
d AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS last_day FROM s),
p AS (
    SELECT last_day, station_id, bool_or(day > last_day - 7) AS now, bool_or(day <= last_day - 7) AS before,
        bool_or(troubled AND day > last_day - 7) AS troubled
    FROM d JOIN s ON day BETWEEN last_day - 13 AND last_day GROUP BY ALL
)
SELECT last_day - 6 AS first_day, last_day, count(station_id) FILTER (now) AS stations,
    count(station_id) FILTER (troubled) AS troubled_stations,
    CASE WHEN bool_or(before) THEN count(station_id) FILTER (now AND NOT before) END AS new_stations,
    CASE WHEN bool_or(before) THEN count(station_id) FILTER (before AND NOT now) END AS gone_stations
FROM p GROUP BY last_day
