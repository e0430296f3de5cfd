-- Frequency of each raw status, NULL included, ranked.
SELECT status, n, row_number() OVER (ORDER BY n DESC, status ASC NULLS LAST) AS rank
FROM (SELECT status, count(*) AS n FROM station_snapshots GROUP BY status)
