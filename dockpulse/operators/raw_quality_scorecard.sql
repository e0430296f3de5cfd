-- One-row raw data quality scorecard.
WITH dup AS (
    SELECT CAST(coalesce(sum(n - 1) FILTER (WHERE n > 1), 0) AS BIGINT) AS duplicate_rows
    FROM (SELECT count(*) AS n FROM station_snapshots GROUP BY station_id, tbin_utc)
)
SELECT count(*) AS total_rows,
    count(DISTINCT station_id) AS unique_stations,
    count(DISTINCT tbin_utc) AS unique_time_bins,
    count(*) FILTER (WHERE station_id IS NULL OR ts_utc IS NULL OR tbin_utc IS NULL) AS missing_key_values,
    count(*) FILTER (WHERE bikes IS NULL OR capacity IS NULL OR mechanical IS NULL OR ebike IS NULL
        OR status IS NULL OR lat IS NULL OR lon IS NULL OR name IS NULL OR temp_C IS NULL
        OR precip_mm IS NULL OR wind_mps IS NULL) AS rows_with_missing_values,
    count(*) FILTER (WHERE bikes < 0 OR capacity < 0 OR mechanical < 0 OR ebike < 0) AS rows_with_negative_counts,
    count(*) FILTER (WHERE bikes > capacity) AS bikes_exceeding_capacity,
    count(*) FILTER (WHERE mechanical + ebike <> bikes) AS inconsistent_bike_totals,
    count(*) FILTER (WHERE status = 'CLOSED') AS closed_station_observations,
    count(*) FILTER (WHERE status IS NOT NULL AND status NOT IN ('OK', 'CLOSED')) AS unexpected_status_values,
    (SELECT duplicate_rows FROM dup) AS duplicate_rows
FROM station_snapshots
