-- Per station and Paris-local hour: empty and full shares while operational.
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
p AS (
    SELECT station_id, CAST(hour(timezone('Europe/Paris', timezone('UTC', time_bin))) AS BIGINT) AS local_hour,
        count(*) FILTER (WHERE status = 'OK') AS operational_observations,
        count(*) FILTER (WHERE is_empty) AS empty_observations,
        count(*) FILTER (WHERE is_full) AS full_observations
    FROM stg GROUP BY ALL
)
SELECT *, empty_observations / NULLIF(operational_observations, 0) AS empty_rate,
    full_observations / NULLIF(operational_observations, 0) AS full_rate,
    (empty_observations + full_observations) / NULLIF(operational_observations, 0) AS availability_issue_rate
FROM p
