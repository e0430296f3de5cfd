-- Trailing seven-day issue rate per station and local day.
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
daily AS (
    SELECT station_id, CAST(timezone('Europe/Paris', timezone('UTC', time_bin)) AS DATE) AS local_date,
        count(*) AS total_observations,
        count(*) FILTER (WHERE status = 'OK') AS operational_observations,
        count(*) FILTER (WHERE is_closed) AS closed_observations,
        count(*) FILTER (WHERE is_empty) AS empty_observations,
        count(*) FILTER (WHERE is_full) AS full_observations
    FROM stg GROUP BY ALL
),
w AS (
    SELECT station_id, local_date,
        count(*) OVER win AS days_in_window,
        CAST(sum(operational_observations) OVER win AS BIGINT) AS window_operational,
        CAST(sum(empty_observations + full_observations) OVER win AS BIGINT) AS window_issue_observations
    FROM daily WHERE station_id IS NOT NULL AND local_date IS NOT NULL
    WINDOW win AS (PARTITION BY station_id ORDER BY local_date RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)
)
SELECT *, window_issue_observations / NULLIF(window_operational, 0) AS window_issue_rate FROM w
