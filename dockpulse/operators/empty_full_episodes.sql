-- Runs of consecutive bins in which a station stayed empty, or stayed full.
WITH clean AS (
    SELECT station_id, tbin_utc, unnest(arg_min(struct_pack(ts_utc := ts_utc, bikes := bikes, capacity := capacity, mechanical := mechanical, ebike := ebike, status := status, lat := lat, lon := lon, name := name, temp_C := temp_C, precip_mm := precip_mm, wind_mps := wind_mps), (ts_utc IS NULL, ts_utc, bikes IS NULL, bikes, capacity IS NULL, capacity, mechanical IS NULL, mechanical, ebike IS NULL, ebike, status IS NULL, status, lat IS NULL, lat, lon IS NULL, lon, name IS NULL, name, temp_C IS NULL, temp_C, precip_mm IS NULL, precip_mm, wind_mps IS NULL, wind_mps)))
    FROM station_snapshots
    WHERE station_id IS NOT NULL AND tbin_utc IS NOT NULL
    GROUP BY station_id, tbin_utc
),
s AS (
    SELECT station_id, tbin_utc,
        CASE WHEN status = 'OK' AND bikes = 0 THEN 'empty'
             WHEN status = 'OK' AND capacity > 0 AND bikes >= capacity THEN 'full'
             ELSE 'other' END AS state
    FROM clean
),
l AS (
    SELECT *, lag(tbin_utc) OVER w AS prev_bin, lag(state) OVER w AS prev_state
    FROM s WINDOW w AS (PARTITION BY station_id ORDER BY tbin_utc)
),
g AS (
    SELECT *, sum(CASE WHEN prev_bin IS NULL OR tbin_utc - prev_bin <> 300000000000 OR prev_state <> state
                       THEN 1 ELSE 0 END) OVER (PARTITION BY station_id ORDER BY tbin_utc ROWS UNBOUNDED PRECEDING) AS episode
    FROM l
)
SELECT station_id, state, make_timestamp(min(tbin_utc) // 1000) AS start_bin,
    make_timestamp(max(tbin_utc) // 1000) AS end_bin, count(*) AS bins, count(*) * 5 AS minutes
FROM g WHERE state <> 'other' GROUP BY station_id, state, episode
