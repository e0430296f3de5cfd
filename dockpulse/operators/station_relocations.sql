-- Coordinate changes per station in observation order.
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
o AS (
    SELECT station_id, observed_at, latitude, longitude,
        lag(latitude) OVER w AS old_latitude, lag(longitude) OVER w AS old_longitude
    FROM stg
    WHERE station_id IS NOT NULL AND observed_at IS NOT NULL
        AND latitude IS NOT NULL AND NOT isnan(latitude) AND longitude IS NOT NULL AND NOT isnan(longitude)
    WINDOW w AS (PARTITION BY station_id ORDER BY observed_at, latitude, longitude)
)
SELECT station_id, observed_at AS moved_at, old_latitude, old_longitude,
    latitude AS new_latitude, longitude AS new_longitude
FROM o WHERE old_latitude IS NOT NULL AND (old_latitude <> latitude OR old_longitude <> longitude)
