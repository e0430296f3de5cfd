-- Per hour of arrival: readings and late readings.
WITH r AS (
    SELECT timezone('UTC', received_at) AS recv,
        epoch_us(received_at) - ts_utc // 1000 AS lag_us
    FROM live_readings
)
SELECT date_trunc('hour', recv) AS received_hour, count(*) AS readings,
    count(*) FILTER (WHERE lag_us > 300000000) AS late_5min,
    count(*) FILTER (WHERE lag_us > 7200000000) AS late_2h,
    max(lag_us) / 1000000.0 AS max_lag_seconds
FROM r GROUP BY 1
