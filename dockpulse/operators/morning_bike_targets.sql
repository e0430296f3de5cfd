-- The best number of bikes at six in the morning, by trying every number.
WITH bins AS (
    SELECT station_id, tbin_utc // 1000 AS bin,
        (make_timestamp(tbin_utc // 1000) AT TIME ZONE 'UTC') AT TIME ZONE 'Europe/Paris' AS local, bikes, capacity
    FROM station_snapshots
    WHERE station_id IS NOT NULL AND tbin_utc IS NOT NULL AND status = 'OK' AND bikes >= 0 AND capacity >= 0
        AND mechanical >= 0 AND ebike >= 0 AND bikes <= capacity AND hour(local) >= 6
    QUALIFY row_number() OVER (PARTITION BY station_id, bin ORDER BY ts_utc NULLS LAST, bikes, capacity) = 1
),
changes AS (
    SELECT station_id, CAST(local AS DATE) AS day, bikes, capacity,
        bikes - first_value(bikes) OVER (PARTITION BY station_id, CAST(local AS DATE) ORDER BY bin) AS change
    FROM bins
),
starts AS (
    SELECT station_id, unnest(range(0, max(capacity) + 1)) AS target FROM changes GROUP BY station_id
),
tried AS (
    SELECT station_id, target, count(*) FILTER (WHERE target + change <= 0 OR target + change >= capacity) AS problems
    FROM starts JOIN changes USING (station_id) GROUP BY ALL
),
best AS (
    SELECT * FROM tried QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY problems, target) = 1
)
SELECT station_id, count(DISTINCT day) AS days, count(*) AS bins, any_value(target) AS target_bikes,
    any_value(problems) AS target_problem_bins, count(*) FILTER (WHERE bikes = 0 OR bikes >= capacity) AS actual_problem_bins
FROM changes JOIN best USING (station_id) GROUP BY station_id
