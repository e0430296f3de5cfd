-- Hourly mart rows with a rate outside [0, 1].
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
),
hourly AS (
    SELECT
        date_trunc('hour', time_bin) AS hour_start_utc,
        count(*) AS time_bins_observed,
        avg(observed_stations) AS avg_observed_stations,
        avg(operational_stations) AS avg_operational_stations,
        avg(closed_stations) AS avg_closed_stations,
        avg(empty_stations) AS avg_empty_stations,
        avg(full_stations) AS avg_full_stations,
        avg(network_available_bikes) AS avg_network_available_bikes,
        avg(network_available_docks) AS avg_network_available_docks,
        sum(empty_stations) / NULLIF(sum(operational_stations), 0) AS empty_station_rate,
        sum(full_stations) / NULLIF(sum(operational_stations), 0) AS full_station_rate,
        sum(empty_stations + full_stations) / NULLIF(sum(operational_stations), 0) AS availability_issue_rate,
        avg(temperature_c) AS avg_temperature_c,
        avg(precipitation_mm) AS avg_precipitation_mm,
        avg(wind_speed_mps) AS avg_wind_speed_mps
    FROM bins
    GROUP BY 1
),
mart AS (
    SELECT
        hour_start_utc,
        timezone('Europe/Paris', timezone('UTC', hour_start_utc)) AS hour_start_local,
        CAST(timezone('Europe/Paris', timezone('UTC', hour_start_utc)) AS DATE) AS observation_date,
        CAST(hour(timezone('Europe/Paris', timezone('UTC', hour_start_utc))) AS BIGINT) AS observation_hour,
        dayname(timezone('Europe/Paris', timezone('UTC', hour_start_utc))) AS weekday_name,
        time_bins_observed, avg_observed_stations, avg_operational_stations, avg_closed_stations,
        avg_empty_stations, avg_full_stations, avg_network_available_bikes, avg_network_available_docks,
        empty_station_rate, full_station_rate, availability_issue_rate,
        avg_temperature_c, avg_precipitation_mm, avg_wind_speed_mps,
        round(empty_station_rate * 100 * 100) / 100 AS empty_station_rate_pct,
        round(full_station_rate * 100 * 100) / 100 AS full_station_rate_pct,
        round(availability_issue_rate * 100 * 100) / 100 AS availability_issue_rate_pct
    FROM hourly
)
SELECT hour_start_utc, empty_station_rate, full_station_rate, availability_issue_rate
FROM mart
WHERE empty_station_rate NOT BETWEEN 0 AND 1 OR full_station_rate NOT BETWEEN 0 AND 1
   OR availability_issue_rate NOT BETWEEN 0 AND 1
