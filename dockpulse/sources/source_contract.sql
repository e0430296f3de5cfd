-- First failing contract rule per delivered file.
WITH req AS (
    SELECT ['bikes', 'capacity', 'ebike', 'lat', 'lon', 'mechanical', 'name', 'precip_mm',
            'station_id', 'status', 'tbin_utc', 'temp_C', 'ts_utc', 'wind_mps'] AS names
),
d AS (
    SELECT f.*, list_sort(list_filter(req.names, lambda x: NOT list_contains(coalesce(f.column_names, []), x))) AS missing
    FROM delivered_files f, req
)
SELECT delivery_id, object_name,
    CASE WHEN content IS NULL THEN 'missing_file' WHEN len(missing) > 0 THEN 'missing_columns'
         WHEN row_count = 0 THEN 'no_rows' ELSE 'valid' END AS verdict,
    CASE WHEN content IS NULL THEN NULL WHEN len(missing) > 0 THEN missing ELSE []::VARCHAR[] END AS missing_columns,
    CASE WHEN content IS NULL THEN NULL ELSE CAST(len(column_names) AS BIGINT) END AS column_count,
    row_count
FROM d
