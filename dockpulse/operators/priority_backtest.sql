-- Per day and priority level: how the stations fared that had the level by earlier days.
WITH rows AS (
    SELECT station_id, CAST(make_timestamp(tbin_utc // 1000) AS DATE) AS day, status = 'OK' AS ok,
        status = 'OK' AND (bikes = 0 OR (capacity > 0 AND bikes >= capacity)) AS issue
    FROM station_snapshots WHERE station_id IS NOT NULL AND tbin_utc IS NOT NULL
),
known AS (
    SELECT d.day, r.station_id, count(*) FILTER (WHERE r.ok) AS operational, count(*) FILTER (WHERE r.issue) AS issues
    FROM (SELECT DISTINCT day FROM rows) d JOIN rows r ON r.day < d.day GROUP BY ALL
),
levels AS (
    SELECT day, station_id, CASE
        WHEN operational = 0 THEN 'NO_OPERATIONAL_DATA'
        WHEN round(issues / operational * 100 * 100) / 100 >= 10 THEN 'HIGH'
        WHEN round(issues / operational * 100 * 100) / 100 >= 5 THEN 'MEDIUM'
        ELSE 'LOW' END AS level
    FROM known
),
fared AS (
    SELECT l.day, l.level, count(DISTINCT l.station_id) AS stations,
        count(*) FILTER (WHERE r.ok) AS operational, count(*) FILTER (WHERE r.issue) AS issues
    FROM levels l LEFT JOIN rows r USING (day, station_id) GROUP BY ALL
)
SELECT day AS observation_date, level AS rebalancing_priority_level, stations,
    operational AS operational_observations, issues AS issue_observations,
    issues / nullif(operational, 0) AS issue_rate,
    issues / nullif(sum(issues) OVER (PARTITION BY day), 0) AS issue_share
FROM fared
