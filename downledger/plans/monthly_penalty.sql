-- Penalty of the billed month 1401/4 per terminal code and marketer, legacy rules, stated in SQL.
WITH {{legacy_slices}},
tot AS (
    SELECT CAST(code AS BIGINT) AS terminal_code, label AS month_label, marketer_id, sum(secs) AS secs
    FROM slices WHERE label = '1401/4' GROUP BY ALL
)
SELECT terminal_code, month_label, marketer_id, secs / 3600.0 AS hours,
    replace(month_label, '/', '0') AS month_id,
    CASE WHEN secs <= 45 * 3600 THEN (secs - 24 * 3600)::BIGINT * 7000 / 3600.0
         WHEN secs <= 81 * 3600 THEN (105000::BIGINT * 3600 + (secs - 45 * 3600) * 9000) / 3600.0
         WHEN secs <= 136 * 3600 THEN (357000::BIGINT * 3600 + (secs - 81 * 3600) * 12000) / 3600.0
         WHEN secs <= 744 * 3600 THEN (907000::BIGINT * 3600 + (secs - 136 * 3600) * 17000) / 3600.0
    END AS penalty
FROM tot WHERE secs > 24 * 3600
