-- Rows beyond the first per repeated station and bin key.
SELECT CAST(coalesce(sum(n - 1) FILTER (WHERE n > 1), 0) AS BIGINT) AS duplicate_rows,
    count(*) FILTER (WHERE n > 1) AS repeated_keys
FROM (SELECT count(*) AS n FROM station_snapshots GROUP BY station_id, tbin_utc)
