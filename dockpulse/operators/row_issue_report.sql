-- Raw rows breaking a quality rule, with the rules they break.
WITH keys AS (
    SELECT station_id, tbin_utc FROM station_snapshots
    WHERE station_id IS NOT NULL AND tbin_utc IS NOT NULL
    GROUP BY station_id, tbin_utc HAVING count(*) > 1
),
flagged AS (
    SELECT r.*, list_filter([
        CASE WHEN r.station_id IS NULL OR r.ts_utc IS NULL OR r.tbin_utc IS NULL THEN 'missing_key' END,
        CASE WHEN r.bikes IS NULL OR r.capacity IS NULL OR r.mechanical IS NULL OR r.ebike IS NULL OR r.status IS NULL
              OR r.lat IS NULL OR r.lon IS NULL OR r.name IS NULL OR r.temp_C IS NULL OR r.precip_mm IS NULL
              OR r.wind_mps IS NULL THEN 'missing_value' END,
        CASE WHEN r.bikes < 0 OR r.capacity < 0 OR r.mechanical < 0 OR r.ebike < 0 THEN 'negative_count' END,
        CASE WHEN r.bikes > r.capacity THEN 'over_capacity' END,
        CASE WHEN r.mechanical + r.ebike <> r.bikes THEN 'inconsistent_total' END,
        CASE WHEN r.status IS NOT NULL AND r.status NOT IN ('OK', 'CLOSED') THEN 'unexpected_status' END,
        CASE WHEN k.station_id IS NOT NULL THEN 'repeated_key' END
    ], lambda x: x IS NOT NULL) AS issues
    FROM station_snapshots r LEFT JOIN keys k ON r.station_id = k.station_id AND r.tbin_utc = k.tbin_utc
)
SELECT f.ts_utc, f.tbin_utc, f.station_id, f.bikes, f.capacity, f.mechanical, f.ebike, f.status, f.lat, f.lon, f.name, f.temp_C, f.precip_mm, f.wind_mps, issues FROM flagged f WHERE len(issues) > 0
