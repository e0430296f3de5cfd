-- Per five-minute bin network metrics.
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
bins AS (
    SELECT
        time_bin,
        count(DISTINCT station_id) AS observed_stations,
        count(*) FILTER (WHERE status = 'OK') AS operational_stations,
        count(*) FILTER (WHERE is_closed) AS closed_stations,
        count(*) FILTER (WHERE is_empty) AS empty_stations,
        count(*) FILTER (WHERE is_full) AS full_stations,
        CAST(coalesce(sum(CASE WHEN status = 'OK' AND NOT has_negative_count AND NOT has_bikes_over_capacity THEN available_bikes END), 0) AS BIGINT) AS network_available_bikes,
        CAST(coalesce(sum(CASE WHEN status = 'OK' AND NOT has_negative_count AND NOT has_bikes_over_capacity THEN available_docks END), 0) AS BIGINT) AS network_available_docks,
        avg(temperature_c) AS temperature_c,
        avg(precipitation_mm) AS precipitation_mm,
        avg(wind_speed_mps) AS wind_speed_mps
    FROM stg
    GROUP BY time_bin
)
SELECT * FROM bins
