-- Status and priority-level values outside their accepted lists.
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
)
SELECT 'staging_snapshots' AS model, 'status' AS column_name, status AS value, count(*) AS n
FROM stg WHERE status IS NOT NULL AND status NOT IN ('OK', 'CLOSED') GROUP BY status
UNION ALL
SELECT 'station_performance', 'rebalancing_priority_level', rebalancing_priority_level, count(*)
FROM mart WHERE rebalancing_priority_level IS NOT NULL
    AND rebalancing_priority_level NOT IN ('HIGH', 'MEDIUM', 'LOW', 'NO_OPERATIONAL_DATA')
GROUP BY rebalancing_priority_level
