-- Time and station coverage of the raw data.
SELECT min(ts_utc) AS earliest_ts_utc, max(ts_utc) AS latest_ts_utc,
    make_timestamp(min(ts_utc) // 1000) AS earliest_observed_at,
    make_timestamp(max(ts_utc) // 1000) AS latest_observed_at,
    count(DISTINCT tbin_utc) AS unique_time_bins, count(DISTINCT station_id) AS unique_stations
FROM station_snapshots
