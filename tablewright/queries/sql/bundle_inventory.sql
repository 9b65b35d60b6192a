-- Each tenant and API's tables, the age of its bundle and whether that is due.
WITH listed AS (
    SELECT string_split(file_path, '/') AS parts, modified_at, size_bytes FROM extract_files
), owners AS (
    SELECT parts[1] AS tenant, parts[2] AS api, modified_at, size_bytes,
        len(parts) = 4 AND parts[3] = 'endpoints' AND ends_with(parts[4], '.csv') AS is_table,
        len(parts) = 4 AND parts[3] = 'total' AS is_bundle
    FROM listed
    WHERE len(parts) >= 3
)
SELECT tenant, api,
    count(*) FILTER (is_table) AS table_count,
    CAST(coalesce(sum(size_bytes) FILTER (is_table), 0) AS BIGINT) AS table_bytes,
    max(modified_at) FILTER (is_table) AS tables_changed_at,
    max(modified_at) FILTER (is_bundle) AS built_at,
    bool_or(is_bundle) AS has_bundle,
    NOT bool_or(is_bundle AND modified_at > TIMESTAMPTZ '2024-03-31 00:00:00+00') AS stale
FROM owners
GROUP BY tenant, api
