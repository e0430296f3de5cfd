-- The 29 declared checks: failures per (model, check).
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
agg AS (
    SELECT
        station_id,
        coalesce(arg_max(station_name, (observed_at, station_name)) FILTER (WHERE station_name IS NOT NULL AND observed_at IS NOT NULL),
                 max(station_name) FILTER (WHERE station_name IS NOT NULL)) AS station_name,
        coalesce(arg_max(latitude, (observed_at, latitude)) FILTER (WHERE latitude IS NOT NULL AND observed_at IS NOT NULL),
                 max(latitude) FILTER (WHERE latitude IS NOT NULL)) AS latitude,
        coalesce(arg_max(longitude, (observed_at, longitude)) FILTER (WHERE longitude IS NOT NULL AND observed_at IS NOT NULL),
                 max(longitude) FILTER (WHERE longitude IS NOT NULL)) AS longitude,
        min(observed_at) AS first_observation_at,
        max(observed_at) AS last_observation_at,
        count(*) AS total_observations,
        count(*) FILTER (WHERE status = 'OK') AS operational_observations,
        count(*) FILTER (WHERE is_closed) AS closed_observations,
        count(*) FILTER (WHERE is_empty) AS empty_observations,
        count(*) FILTER (WHERE is_full) AS full_observations,
        avg(CASE WHEN status = 'OK' AND NOT has_negative_count AND NOT has_bikes_over_capacity THEN available_bikes END) AS avg_available_bikes,
        avg(CASE WHEN status = 'OK' AND NOT has_negative_count AND NOT has_bikes_over_capacity THEN available_docks END) AS avg_available_docks,
        avg(CASE WHEN status = 'OK' AND NOT has_negative_count THEN capacity END) AS avg_capacity,
        count(*) FILTER (WHERE has_inconsistent_bike_total OR has_bikes_over_capacity OR has_negative_count) AS quality_issue_observations
    FROM stg
    GROUP BY station_id
),
rates AS (
    SELECT *,
        empty_observations / NULLIF(operational_observations, 0) AS empty_rate,
        full_observations / NULLIF(operational_observations, 0) AS full_rate,
        closed_observations / NULLIF(total_observations, 0) AS closed_rate,
        (empty_observations + full_observations) / NULLIF(operational_observations, 0) AS availability_issue_rate,
        quality_issue_observations / NULLIF(total_observations, 0) AS quality_issue_rate
    FROM agg
),
mart AS (
    SELECT
        station_id, station_name, latitude, longitude, first_observation_at, last_observation_at,
        total_observations, operational_observations, closed_observations, empty_observations,
        full_observations, avg_available_bikes, avg_available_docks, avg_capacity,
        quality_issue_observations, empty_rate, full_rate, closed_rate, availability_issue_rate,
        quality_issue_rate,
        round(empty_rate * 100 * 100) / 100 AS empty_rate_pct,
        round(full_rate * 100 * 100) / 100 AS full_rate_pct,
        round(closed_rate * 100 * 100) / 100 AS closed_rate_pct,
        round(availability_issue_rate * 100 * 100) / 100 AS availability_issue_rate_pct,
        round(quality_issue_rate * 100 * 100) / 100 AS quality_issue_rate_pct,
        round(availability_issue_rate * 100 * 100) / 100 AS rebalancing_priority_score,
        CASE
            WHEN operational_observations = 0 THEN 'NO_OPERATIONAL_DATA'
            WHEN round(availability_issue_rate * 100 * 100) / 100 >= 10 THEN 'HIGH'
            WHEN round(availability_issue_rate * 100 * 100) / 100 >= 5 THEN 'MEDIUM'
            ELSE 'LOW'
        END AS rebalancing_priority_level
    FROM rates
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
hmart AS (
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
SELECT model, "check", CAST(failures AS BIGINT) AS failures FROM (SELECT 'staging_snapshots' AS model, 'not_null:observed_at' AS "check", count(*) FILTER (WHERE observed_at IS NULL) AS failures FROM stg) AS part(model, "check", failures)
UNION ALL
SELECT model, "check", CAST(failures AS BIGINT) AS failures FROM (SELECT 'staging_snapshots' AS model, 'not_null:time_bin' AS "check", count(*) FILTER (WHERE time_bin IS NULL) AS failures FROM stg) AS part(model, "check", failures)
UNION ALL
SELECT model, "check", CAST(failures AS BIGINT) AS failures FROM (SELECT 'staging_snapshots' AS model, 'not_null:station_id' AS "check", count(*) FILTER (WHERE station_id IS NULL) AS failures FROM stg) AS part(model, "check", failures)
UNION ALL
SELECT model, "check", CAST(failures AS BIGINT) AS failures FROM (SELECT 'staging_snapshots' AS model, 'not_null:station_name' AS "check", count(*) FILTER (WHERE station_name IS NULL) AS failures FROM stg) AS part(model, "check", failures)
UNION ALL
SELECT model, "check", CAST(failures AS BIGINT) AS failures FROM (SELECT 'staging_snapshots' AS model, 'not_null:status' AS "check", count(*) FILTER (WHERE status IS NULL) AS failures FROM stg) AS part(model, "check", failures)
UNION ALL
SELECT model, "check", CAST(failures AS BIGINT) AS failures FROM (SELECT 'staging_snapshots' AS model, 'not_null:is_empty' AS "check", count(*) FILTER (WHERE is_empty IS NULL) AS failures FROM stg) AS part(model, "check", failures)
UNION ALL
SELECT model, "check", CAST(failures AS BIGINT) AS failures FROM (SELECT 'staging_snapshots' AS model, 'not_null:is_full' AS "check", count(*) FILTER (WHERE is_full IS NULL) AS failures FROM stg) AS part(model, "check", failures)
UNION ALL
SELECT model, "check", CAST(failures AS BIGINT) AS failures FROM (SELECT 'staging_snapshots' AS model, 'not_null:is_closed' AS "check", count(*) FILTER (WHERE is_closed IS NULL) AS failures FROM stg) AS part(model, "check", failures)
UNION ALL
SELECT model, "check", CAST(failures AS BIGINT) AS failures FROM (SELECT 'staging_snapshots' AS model, 'accepted_values:status' AS "check", count(DISTINCT status) FILTER (WHERE status NOT IN ('OK', 'CLOSED')) FROM stg) AS part(model, "check", failures)
UNION ALL
SELECT model, "check", CAST(failures AS BIGINT) AS failures FROM (SELECT 'staging_snapshots' AS model, 'unique_key:station_id,time_bin' AS "check", count(*) FROM (SELECT 1 FROM stg GROUP BY station_id, time_bin HAVING count(*) > 1)) AS part(model, "check", failures)
UNION ALL
SELECT model, "check", CAST(failures AS BIGINT) AS failures FROM (SELECT 'station_performance' AS model, 'not_null:station_id' AS "check", count(*) FILTER (WHERE station_id IS NULL) AS failures FROM mart) AS part(model, "check", failures)
UNION ALL
SELECT model, "check", CAST(failures AS BIGINT) AS failures FROM (SELECT 'station_performance' AS model, 'not_null:station_name' AS "check", count(*) FILTER (WHERE station_name IS NULL) AS failures FROM mart) AS part(model, "check", failures)
UNION ALL
SELECT model, "check", CAST(failures AS BIGINT) AS failures FROM (SELECT 'station_performance' AS model, 'not_null:total_observations' AS "check", count(*) FILTER (WHERE total_observations IS NULL) AS failures FROM mart) AS part(model, "check", failures)
UNION ALL
SELECT model, "check", CAST(failures AS BIGINT) AS failures FROM (SELECT 'station_performance' AS model, 'not_null:operational_observations' AS "check", count(*) FILTER (WHERE operational_observations IS NULL) AS failures FROM mart) AS part(model, "check", failures)
UNION ALL
SELECT model, "check", CAST(failures AS BIGINT) AS failures FROM (SELECT 'station_performance' AS model, 'not_null:rebalancing_priority_level' AS "check", count(*) FILTER (WHERE rebalancing_priority_level IS NULL) AS failures FROM mart) AS part(model, "check", failures)
UNION ALL
SELECT model, "check", CAST(failures AS BIGINT) AS failures FROM (SELECT 'station_performance' AS model, 'unique:station_id' AS "check", count(*) FROM (SELECT 1 FROM mart WHERE station_id IS NOT NULL GROUP BY station_id HAVING count(*) > 1)) AS part(model, "check", failures)
UNION ALL
SELECT model, "check", CAST(failures AS BIGINT) AS failures FROM (SELECT 'station_performance' AS model, 'accepted_values:rebalancing_priority_level' AS "check", count(DISTINCT rebalancing_priority_level) FILTER (WHERE rebalancing_priority_level NOT IN ('HIGH', 'MEDIUM', 'LOW', 'NO_OPERATIONAL_DATA')) FROM mart) AS part(model, "check", failures)
UNION ALL
SELECT model, "check", CAST(failures AS BIGINT) AS failures FROM (SELECT 'station_performance' AS model, 'valid_rates:empty_rate,full_rate,closed_rate,availability_issue_rate,quality_issue_rate' AS "check", count(*) FILTER (WHERE empty_rate NOT BETWEEN 0 AND 1 OR full_rate NOT BETWEEN 0 AND 1 OR closed_rate NOT BETWEEN 0 AND 1 OR availability_issue_rate NOT BETWEEN 0 AND 1 OR quality_issue_rate NOT BETWEEN 0 AND 1) FROM mart) AS part(model, "check", failures)
UNION ALL
SELECT model, "check", CAST(failures AS BIGINT) AS failures FROM (SELECT 'station_performance' AS model, 'reconcile:total_observations' AS "check", CASE WHEN (SELECT count(*) FROM stg) <> (SELECT sum(total_observations) FROM mart) THEN 1 ELSE 0 END) AS part(model, "check", failures)
UNION ALL
SELECT model, "check", CAST(failures AS BIGINT) AS failures FROM (SELECT 'network_hourly' AS model, 'not_null:hour_start_utc' AS "check", count(*) FILTER (WHERE hour_start_utc IS NULL) AS failures FROM hmart) AS part(model, "check", failures)
UNION ALL
SELECT model, "check", CAST(failures AS BIGINT) AS failures FROM (SELECT 'network_hourly' AS model, 'not_null:hour_start_local' AS "check", count(*) FILTER (WHERE hour_start_local IS NULL) AS failures FROM hmart) AS part(model, "check", failures)
UNION ALL
SELECT model, "check", CAST(failures AS BIGINT) AS failures FROM (SELECT 'network_hourly' AS model, 'not_null:observation_date' AS "check", count(*) FILTER (WHERE observation_date IS NULL) AS failures FROM hmart) AS part(model, "check", failures)
UNION ALL
SELECT model, "check", CAST(failures AS BIGINT) AS failures FROM (SELECT 'network_hourly' AS model, 'not_null:observation_hour' AS "check", count(*) FILTER (WHERE observation_hour IS NULL) AS failures FROM hmart) AS part(model, "check", failures)
UNION ALL
SELECT model, "check", CAST(failures AS BIGINT) AS failures FROM (SELECT 'network_hourly' AS model, 'not_null:weekday_name' AS "check", count(*) FILTER (WHERE weekday_name IS NULL) AS failures FROM hmart) AS part(model, "check", failures)
UNION ALL
SELECT model, "check", CAST(failures AS BIGINT) AS failures FROM (SELECT 'network_hourly' AS model, 'not_null:time_bins_observed' AS "check", count(*) FILTER (WHERE time_bins_observed IS NULL) AS failures FROM hmart) AS part(model, "check", failures)
UNION ALL
SELECT model, "check", CAST(failures AS BIGINT) AS failures FROM (SELECT 'network_hourly' AS model, 'not_null:availability_issue_rate' AS "check", count(*) FILTER (WHERE availability_issue_rate IS NULL) AS failures FROM hmart) AS part(model, "check", failures)
UNION ALL
SELECT model, "check", CAST(failures AS BIGINT) AS failures FROM (SELECT 'network_hourly' AS model, 'unique:hour_start_utc' AS "check", count(*) FROM (SELECT 1 FROM hmart WHERE hour_start_utc IS NOT NULL GROUP BY hour_start_utc HAVING count(*) > 1)) AS part(model, "check", failures)
UNION ALL
SELECT model, "check", CAST(failures AS BIGINT) AS failures FROM (SELECT 'network_hourly' AS model, 'valid_rates:empty_station_rate,full_station_rate,availability_issue_rate' AS "check", count(*) FILTER (WHERE empty_station_rate NOT BETWEEN 0 AND 1 OR full_station_rate NOT BETWEEN 0 AND 1 OR availability_issue_rate NOT BETWEEN 0 AND 1) FROM hmart) AS part(model, "check", failures)
UNION ALL
SELECT model, "check", CAST(failures AS BIGINT) AS failures FROM (SELECT 'network_hourly' AS model, 'reconcile:time_bins_observed' AS "check", CASE WHEN (SELECT count(DISTINCT time_bin) FROM stg) <> (SELECT sum(time_bins_observed) FROM hmart) THEN 1 ELSE 0 END) AS part(model, "check", failures)
