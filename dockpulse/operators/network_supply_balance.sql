-- Rebalancing workload per UTC hour over the clean panel's trusted readings.
WITH clean AS (
    SELECT station_id, tbin_utc, unnest(arg_min(struct_pack(ts_utc := ts_utc, bikes := bikes, capacity := capacity, mechanical := mechanical, ebike := ebike, status := status, lat := lat, lon := lon, name := name, temp_C := temp_C, precip_mm := precip_mm, wind_mps := wind_mps), (ts_utc IS NULL, ts_utc, bikes IS NULL, bikes, capacity IS NULL, capacity, mechanical IS NULL, mechanical, ebike IS NULL, ebike, status IS NULL, status, lat IS NULL, lat, lon IS NULL, lon, name IS NULL, name, temp_C IS NULL, temp_C, precip_mm IS NULL, precip_mm, wind_mps IS NULL, wind_mps)))
    FROM station_snapshots
    WHERE station_id IS NOT NULL AND tbin_utc IS NOT NULL
    GROUP BY station_id, tbin_utc
),
r AS (
    SELECT make_timestamp(tbin_utc // 1000) AS time_bin,
        greatest(CAST(ceil(capacity * 0.2) AS BIGINT) - bikes, 0) AS short,
        greatest(bikes - CAST(floor(capacity * 0.8) AS BIGINT), 0) AS excess
    FROM clean
    WHERE status = 'OK' AND NOT (bikes < 0 OR capacity < 0 OR mechanical < 0 OR ebike < 0)
        AND NOT (bikes > capacity) AND capacity > 0
),
bins AS (
    SELECT time_bin, count(*) AS stations,
        count(*) FILTER (WHERE short > 0) AS stations_short,
        count(*) FILTER (WHERE excess > 0) AS stations_over,
        CAST(sum(short) AS BIGINT) AS bikes_needed, CAST(sum(excess) AS BIGINT) AS docks_needed
    FROM r GROUP BY time_bin
)
SELECT date_trunc('hour', time_bin) AS hour_start_utc, count(*) AS bins,
    avg(stations) AS avg_stations, avg(stations_short) AS avg_stations_short,
    avg(stations_over) AS avg_stations_over, avg(bikes_needed) AS avg_bikes_needed,
    avg(docks_needed) AS avg_docks_needed, max(bikes_needed) AS max_bikes_needed,
    max(docks_needed) AS max_docks_needed
FROM bins GROUP BY 1
