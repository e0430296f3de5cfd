-- Agreement of the live feed with the snapshot panel on shared station bins.
WITH s AS (
    SELECT station_id, tbin_utc, unnest(arg_min(struct_pack(ts_utc := ts_utc, bikes := bikes, capacity := capacity, mechanical := mechanical, ebike := ebike, status := status, lat := lat, lon := lon, name := name, temp_C := temp_C, precip_mm := precip_mm, wind_mps := wind_mps), (ts_utc IS NULL, ts_utc, bikes IS NULL, bikes, capacity IS NULL, capacity, mechanical IS NULL, mechanical, ebike IS NULL, ebike, status IS NULL, status, lat IS NULL, lat, lon IS NULL, lon, name IS NULL, name, temp_C IS NULL, temp_C, precip_mm IS NULL, precip_mm, wind_mps IS NULL, wind_mps)))
    FROM station_snapshots
    WHERE station_id IS NOT NULL AND tbin_utc IS NOT NULL
    GROUP BY station_id, tbin_utc
),
l AS (
    SELECT station_id, tbin_utc, unnest(arg_min(struct_pack(ts_utc := ts_utc, bikes := bikes, capacity := capacity, mechanical := mechanical, ebike := ebike, status := status, lat := lat, lon := lon, name := name, temp_C := temp_C, precip_mm := precip_mm, wind_mps := wind_mps), (ts_utc IS NULL, ts_utc, bikes IS NULL, bikes, capacity IS NULL, capacity, mechanical IS NULL, mechanical, ebike IS NULL, ebike, status IS NULL, status, lat IS NULL, lat, lon IS NULL, lon, name IS NULL, name, temp_C IS NULL, temp_C, precip_mm IS NULL, precip_mm, wind_mps IS NULL, wind_mps)))
    FROM live_readings
    WHERE station_id IS NOT NULL AND tbin_utc IS NOT NULL
    GROUP BY station_id, tbin_utc
),
pairs AS (
    SELECT s.tbin_utc, CASE WHEN s.status = 'CLOSED' THEN 'closed' WHEN s.status = 'OK' AND s.bikes = 0 THEN 'empty'
             WHEN s.status = 'OK' AND s.capacity > 0 AND s.bikes >= s.capacity THEN 'full'
             WHEN s.status = 'OK' THEN 'open' ELSE 'other' END AS s_state,
        CASE WHEN l.status = 'CLOSED' THEN 'closed' WHEN l.status = 'OK' AND l.bikes = 0 THEN 'empty'
             WHEN l.status = 'OK' AND l.capacity > 0 AND l.bikes >= l.capacity THEN 'full'
             WHEN l.status = 'OK' THEN 'open' ELSE 'other' END AS l_state,
        s.bikes AS s_bikes, l.bikes AS l_bikes
    FROM s JOIN l ON s.station_id = l.station_id AND s.tbin_utc = l.tbin_utc
)
SELECT date_trunc('hour', make_timestamp(tbin_utc // 1000)) AS hour_start_utc, count(*) AS pairs,
    count(*) FILTER (WHERE s_state = l_state) AS same_state,
    avg(abs(s_bikes - l_bikes)) AS mean_abs_bike_difference,
    count(*) FILTER (WHERE s_state = l_state) / count(*) AS agreement_rate
FROM pairs GROUP BY 1
