-- The profiler rule counts, a NULL bike count being inconsistent.
SELECT count(*) FILTER (WHERE bikes < 0) AS negative_bikes,
    count(*) FILTER (WHERE capacity < 0) AS negative_capacity,
    count(*) FILTER (WHERE coalesce(mechanical + ebike <> bikes, true)) AS inconsistent_totals,
    count(*) FILTER (WHERE bikes > capacity) AS bikes_over_capacity
FROM station_snapshots
