-- One reading per station and bin: the earliest, keyless rows dropped.
WITH clean AS (
    SELECT station_id, tbin_utc, unnest(arg_min(struct_pack(ts_utc := ts_utc, bikes := bikes, capacity := capacity, mechanical := mechanical, ebike := ebike, status := status, lat := lat, lon := lon, name := name, temp_C := temp_C, precip_mm := precip_mm, wind_mps := wind_mps), (ts_utc IS NULL, ts_utc, bikes IS NULL, bikes, capacity IS NULL, capacity, mechanical IS NULL, mechanical, ebike IS NULL, ebike, status IS NULL, status, lat IS NULL, lat, lon IS NULL, lon, name IS NULL, name, temp_C IS NULL, temp_C, precip_mm IS NULL, precip_mm, wind_mps IS NULL, wind_mps)))
    FROM station_snapshots
    WHERE station_id IS NOT NULL AND tbin_utc IS NOT NULL
    GROUP BY station_id, tbin_utc
)
SELECT ts_utc, tbin_utc, station_id, bikes, capacity, mechanical, ebike, status, lat, lon, name, temp_C, precip_mm, wind_mps FROM clean
