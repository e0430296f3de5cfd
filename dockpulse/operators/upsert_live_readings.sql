-- Raw rows with every live key replaced by its newest received reading.
WITH winners AS (
    SELECT station_id, tbin_utc, unnest(arg_max(struct_pack(ts_utc := ts_utc, bikes := bikes, capacity := capacity, mechanical := mechanical, ebike := ebike, status := status, lat := lat, lon := lon, name := name, temp_C := temp_C, precip_mm := precip_mm, wind_mps := wind_mps), (received_at, ts_utc IS NOT NULL, ts_utc, bikes IS NOT NULL, bikes, capacity IS NOT NULL, capacity, mechanical IS NOT NULL, mechanical, ebike IS NOT NULL, ebike, status IS NOT NULL, status, lat IS NOT NULL, lat, lon IS NOT NULL, lon, name IS NOT NULL, name, temp_C IS NOT NULL, temp_C, precip_mm IS NOT NULL, precip_mm, wind_mps IS NOT NULL, wind_mps)))
    FROM live_readings
    WHERE station_id IS NOT NULL AND tbin_utc IS NOT NULL
    GROUP BY station_id, tbin_utc
)
SELECT ts_utc, tbin_utc, station_id, bikes, capacity, mechanical, ebike, status, lat, lon, name, temp_C, precip_mm, wind_mps FROM station_snapshots s
WHERE NOT EXISTS (SELECT 1 FROM winners w WHERE w.station_id = s.station_id AND w.tbin_utc = s.tbin_utc)
UNION ALL
SELECT ts_utc, tbin_utc, station_id, bikes, capacity, mechanical, ebike, status, lat, lon, name, temp_C, precip_mm, wind_mps FROM winners
