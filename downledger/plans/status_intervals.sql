-- State intervals between consecutive change points.
WITH {{outage_chain}}
SELECT terminal_id, start_ts, end_ts, status::INTEGER AS status, end_status::INTEGER AS end_status,
    (((date_diff('second', start_ts, end_ts)::HUGEINT * 10000000000000 + 1800) // 3600)::DECIMAL(38, 0)
        * 0.0000000000001::DECIMAL(38, 13))::DECIMAL(38, 13) AS hours
FROM closed
