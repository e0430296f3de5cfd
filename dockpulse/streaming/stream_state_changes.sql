-- Station state changes in event-time order from the live readings.
WITH firsts AS (
    SELECT station_id, tbin_utc,
        arg_min(status, (ts_utc IS NULL, ts_utc, status IS NULL, status, bikes IS NULL, bikes, capacity IS NULL, capacity)) AS status,
        arg_min(bikes, (ts_utc IS NULL, ts_utc, status IS NULL, status, bikes IS NULL, bikes, capacity IS NULL, capacity)) AS bikes,
        arg_min(capacity, (ts_utc IS NULL, ts_utc, status IS NULL, status, bikes IS NULL, bikes, capacity IS NULL, capacity)) AS capacity
    FROM live_readings WHERE station_id IS NOT NULL AND tbin_utc IS NOT NULL
    GROUP BY station_id, tbin_utc
),
s AS (
    SELECT station_id, tbin_utc,
        CASE WHEN status = 'CLOSED' THEN 'closed'
             WHEN status = 'OK' AND bikes = 0 THEN 'empty'
             WHEN status = 'OK' AND capacity > 0 AND bikes >= capacity THEN 'full'
             WHEN status = 'OK' THEN 'open' ELSE 'other' END AS state
    FROM firsts
),
l AS (SELECT *, lag(state) OVER (PARTITION BY station_id ORDER BY tbin_utc) AS previous_state FROM s)
SELECT station_id, make_timestamp(tbin_utc // 1000) AS time_bin, previous_state, state
FROM l WHERE previous_state IS NOT NULL AND previous_state <> state
