-- Raw rows identical in all fourteen columns, with their copies.
SELECT ts_utc, tbin_utc, station_id, bikes, capacity, mechanical, ebike, status, lat, lon, name, temp_C, precip_mm, wind_mps, count(*) AS copies
FROM station_snapshots
GROUP BY ALL
HAVING count(*) > 1
