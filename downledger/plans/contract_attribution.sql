-- Charged segments of silent outages per contract (legacy tags IN, cur, pre).
WITH {{legacy_slices}}
SELECT g.code AS terminal_code, printf('%04d%02d%02d', c.y, c.m, c.pd) AS day_key,
    g.s AS outage_start, g.e AS outage_end, g.end_status::INTEGER AS end_status, g.marketer_id, g.tag,
    g.cs AS contract_start, g.ce AS contract_end, g.fs AS seg_start, g.fe AS seg_end,
    (((date_diff('second', g.fs, g.fe)::HUGEINT * 10000000000000 + 1800) // 3600)::DECIMAL(38, 0)
        * 0.0000000000001::DECIMAL(38, 13))::DECIMAL(38, 13) AS hours
FROM segs g JOIN cal c ON c.gdate = g.e::DATE
