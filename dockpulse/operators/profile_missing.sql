-- Missing values per raw column, only columns with some, ranked.
WITH counts AS (SELECT count(*) FILTER (WHERE ts_utc IS NULL) AS "ts_utc", count(*) FILTER (WHERE tbin_utc IS NULL) AS "tbin_utc", count(*) FILTER (WHERE station_id IS NULL) AS "station_id", count(*) FILTER (WHERE bikes IS NULL) AS "bikes", count(*) FILTER (WHERE capacity IS NULL) AS "capacity", count(*) FILTER (WHERE mechanical IS NULL) AS "mechanical", count(*) FILTER (WHERE ebike IS NULL) AS "ebike", count(*) FILTER (WHERE status IS NULL) AS "status", count(*) FILTER (WHERE lat IS NULL OR isnan(lat)) AS "lat", count(*) FILTER (WHERE lon IS NULL OR isnan(lon)) AS "lon", count(*) FILTER (WHERE name IS NULL) AS "name", count(*) FILTER (WHERE temp_C IS NULL OR isnan(temp_C)) AS "temp_C", count(*) FILTER (WHERE precip_mm IS NULL OR isnan(precip_mm)) AS "precip_mm", count(*) FILTER (WHERE wind_mps IS NULL OR isnan(wind_mps)) AS "wind_mps" FROM station_snapshots),
long AS (UNPIVOT counts ON COLUMNS(*) INTO NAME column_name VALUE missing)
SELECT column_name, missing, row_number() OVER (ORDER BY missing DESC, column_name ASC) AS rank
FROM long WHERE missing > 0
