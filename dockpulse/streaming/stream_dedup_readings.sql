-- Each live reading once, at its first arrival.
WITH firsts AS (
    SELECT station_id, tbin_utc, ts_utc,
        unnest(arg_min(struct_pack(bikes := bikes, capacity := capacity, mechanical := mechanical, ebike := ebike, status := status, lat := lat, lon := lon, name := name, temp_C := temp_C, precip_mm := precip_mm, wind_mps := wind_mps, received_at := received_at), (received_at, bikes IS NULL, bikes, capacity IS NULL, capacity, mechanical IS NULL, mechanical, ebike IS NULL, ebike, status IS NULL, status, lat IS NULL, lat, lon IS NULL, lon, name IS NULL, name, temp_C IS NULL, temp_C, precip_mm IS NULL, precip_mm, wind_mps IS NULL, wind_mps)))
    FROM live_readings
    WHERE station_id IS NOT NULL AND tbin_utc IS NOT NULL AND ts_utc IS NOT NULL
    GROUP BY station_id, tbin_utc, ts_utc
)
SELECT ts_utc, tbin_utc, station_id, bikes, capacity, mechanical, ebike, status, lat, lon, name, temp_C, precip_mm, wind_mps, received_at FROM firsts
