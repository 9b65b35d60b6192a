-- The first fault in the settings behind each queued scan.
SELECT r.request_id, r.endpoint_id,
    CASE
        WHEN s.endpoint_id IS NULL THEN 'unknown_endpoint'
        WHEN coalesce(data_url, '') = '' THEN 'no_url'
        WHEN (paging IN ('none', 'next_link', 'keyed')
            OR paging = 'offset' AND count_path <> '' AND limit_path <> '' AND offset_param <> ''
            OR paging = 'fixed_limit' AND offset_param <> '' AND limit_param <> '' AND static_limit >= 1
        ) IS NOT TRUE THEN 'bad_paging'
        WHEN (auth_mode = 'none'
            OR auth_mode = 'bearer' AND access_token <> ''
            OR auth_mode = 'basic' AND username <> '' AND password <> ''
            OR auth_mode = 'exchange' AND username <> '' AND password <> '' AND auth_url <> ''
        ) IS NOT TRUE THEN 'bad_auth'
        WHEN coalesce(record_limit, 0) < 1 THEN 'bad_limit'
        ELSE 'ok'
    END AS verdict
FROM scan_requests r
LEFT JOIN endpoint_specs s ON s.endpoint_id = r.endpoint_id
