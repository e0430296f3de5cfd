-- Staging rows NULL in a declared not-null column, one row per column.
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
cols AS (
    SELECT unnest(['observed_at', 'time_bin', 'station_id', 'station_name', 'status', 'is_empty', 'is_full', 'is_closed']) AS column_name
)
SELECT c.column_name, s.observed_at, s.time_bin, s.station_id
FROM stg s JOIN cols c ON
    (c.column_name = 'observed_at' AND s.observed_at IS NULL)
    OR (c.column_name = 'time_bin' AND s.time_bin IS NULL)
    OR (c.column_name = 'station_id' AND s.station_id IS NULL)
    OR (c.column_name = 'station_name' AND s.station_name IS NULL)
    OR (c.column_name = 'status' AND s.status IS NULL)
    OR (c.column_name = 'is_empty' AND s.is_empty IS NULL)
    OR (c.column_name = 'is_full' AND s.is_full IS NULL)
    OR (c.column_name = 'is_closed' AND s.is_closed IS NULL)
