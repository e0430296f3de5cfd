-- Rows whose station and bin key is shared, all counted.
SELECT CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT) AS rows_in_repeated_keys
FROM (SELECT count(*) AS n FROM station_snapshots GROUP BY station_id, tbin_utc)
