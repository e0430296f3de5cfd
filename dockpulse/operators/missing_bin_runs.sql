-- Runs of absent bins between consecutive reported bins of a station.
WITH b AS (
    SELECT DISTINCT station_id, tbin_utc FROM station_snapshots
    WHERE station_id IS NOT NULL AND tbin_utc IS NOT NULL
),
g AS (
    SELECT station_id, tbin_utc, lag(tbin_utc) OVER (PARTITION BY station_id ORDER BY tbin_utc) AS prev FROM b
)
SELECT station_id, make_timestamp((prev + 300000000000) // 1000) AS gap_start,
    make_timestamp((tbin_utc - 300000000000) // 1000) AS gap_end,
    (tbin_utc - prev) // 300000000000 - 1 AS missing_bins
FROM g WHERE prev IS NOT NULL AND (tbin_utc - prev) // 300000000000 - 1 >= 1
