-- Per station, the share of the network bin span it reported in.
WITH span AS (
    SELECT (max(tbin_utc) - min(tbin_utc)) // 300000000000 + 1 AS span_bins FROM station_snapshots
)
SELECT station_id, count(*) AS rows, count(DISTINCT tbin_utc) AS bins_observed,
    make_timestamp(min(tbin_utc) // 1000) AS first_bin, make_timestamp(max(tbin_utc) // 1000) AS last_bin,
    CAST((SELECT span_bins FROM span) AS BIGINT) AS span_bins,
    count(DISTINCT tbin_utc) / (SELECT span_bins FROM span) AS completeness
FROM station_snapshots WHERE station_id IS NOT NULL GROUP BY station_id
