-- Bikes taken and returned per station and Paris-local hour between consecutive trusted bins.
WITH clean AS (
    SELECT station_id, tbin_utc, unnest(arg_min(struct_pack(ts_utc := ts_utc, bikes := bikes, capacity := capacity, mechanical := mechanical, ebike := ebike, status := status, lat := lat, lon := lon, name := name, temp_C := temp_C, precip_mm := precip_mm, wind_mps := wind_mps), (ts_utc IS NULL, ts_utc, bikes IS NULL, bikes, capacity IS NULL, capacity, mechanical IS NULL, mechanical, ebike IS NULL, ebike, status IS NULL, status, lat IS NULL, lat, lon IS NULL, lon, name IS NULL, name, temp_C IS NULL, temp_C, precip_mm IS NULL, precip_mm, wind_mps IS NULL, wind_mps)))
    FROM station_snapshots
    WHERE station_id IS NOT NULL AND tbin_utc IS NOT NULL
    GROUP BY station_id, tbin_utc
),
r AS (
    SELECT station_id, tbin_utc, bikes,
        coalesce(status = 'OK' AND NOT (bikes < 0 OR capacity < 0 OR mechanical < 0 OR ebike < 0)
                 AND NOT (bikes > capacity) AND bikes IS NOT NULL, false) AS ok
    FROM clean
),
l AS (
    SELECT *, lag(tbin_utc) OVER w AS prev_bin, lag(bikes) OVER w AS prev_bikes, lag(ok) OVER w AS prev_ok
    FROM r WINDOW w AS (PARTITION BY station_id ORDER BY tbin_utc)
),
p AS (
    SELECT station_id, tbin_utc, bikes - prev_bikes AS delta FROM l
    WHERE ok AND prev_ok AND tbin_utc - prev_bin = 300000000000
)
SELECT station_id, CAST(hour(timezone('Europe/Paris', timezone('UTC', make_timestamp(tbin_utc // 1000)))) AS BIGINT) AS local_hour,
    count(*) AS intervals,
    CAST(sum(greatest(-delta, 0)) AS BIGINT) AS bikes_taken,
    CAST(sum(greatest(delta, 0)) AS BIGINT) AS bikes_returned,
    CAST(sum(delta) AS BIGINT) AS net_change,
    sum(delta) / count(*) AS mean_net_change_per_interval
FROM p GROUP BY ALL
