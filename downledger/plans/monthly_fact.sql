-- Legacy month slices of every charged segment.
WITH {{legacy_slices}}
SELECT CAST(code AS BIGINT) AS terminal_code, label AS month_label, marketer_id, secs / 3600.0 AS hours,
    fs AS seg_start, fe AS seg_end, cs AS contract_start, ce AS contract_end
FROM slices
