-- The fourteen source columns of every raw row, unchanged.
SELECT ts_utc, tbin_utc, station_id, bikes, capacity, mechanical, ebike, status, lat, lon, name, temp_C, precip_mm, wind_mps FROM station_snapshots
