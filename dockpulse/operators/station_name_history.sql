-- Every distinct name of each station, with first and last sighting.
WITH stg AS (
    SELECT
        make_timestamp(ts_utc // 1000) AS observed_at,
        make_timestamp(tbin_utc // 1000) AS time_bin,
        station_id, name AS station_name, lat AS latitude, lon AS longitude, status,
        bikes AS available_bikes, capacity, mechanical AS available_mechanical_bikes,
        ebike AS available_ebikes, capacity - bikes AS available_docks,
        temp_C AS temperature_c, precip_mm AS precipitation_mm, wind_mps AS wind_speed_mps,
        status = 'CLOSED' AS is_closed,
        status = 'OK' AND bikes = 0 AS is_empty,
        status = 'OK' AND capacity > 0 AND bikes >= capacity AS is_full,
        mechanical + ebike <> bikes AS has_inconsistent_bike_total,
        bikes > capacity AS has_bikes_over_capacity,
        bikes < 0 OR capacity < 0 OR mechanical < 0 OR ebike < 0 AS has_negative_count
    FROM station_snapshots
),
cur AS (
    SELECT station_id,
        coalesce(arg_max(station_name, (observed_at, station_name)) FILTER (WHERE station_name IS NOT NULL AND observed_at IS NOT NULL),
                 max(station_name) FILTER (WHERE station_name IS NOT NULL)) AS current_name
    FROM stg GROUP BY station_id
)
SELECT s.station_id, s.station_name, min(observed_at) AS first_seen, max(observed_at) AS last_seen,
    count(*) AS rows, coalesce(s.station_name = any_value(c.current_name), false) AS is_current
FROM stg s LEFT JOIN cur c ON s.station_id = c.station_id
WHERE s.station_id IS NOT NULL AND s.station_name IS NOT NULL
GROUP BY s.station_id, s.station_name
