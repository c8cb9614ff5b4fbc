-- Chargeable hours per terminal code, month label and marketer over all legacy month slices.
WITH {{legacy_slices}}
SELECT CAST(code AS BIGINT) AS terminal_code, label AS month_label,
    (CAST(split_part(label, '/', 1) AS INTEGER) * 100 + CAST(split_part(label, '/', 2) AS INTEGER)) AS month_key,
    marketer_id, sum(secs) / 3600.0 AS hours
FROM slices GROUP BY ALL
