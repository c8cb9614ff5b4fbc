-- Period outages with the number of transactions at their code during them.
WITH {{silent_and_periods}}
SELECT terminal_id, code AS terminal_code, profile_name, s AS start_ts, s_persian AS start_persian,
    e AS end_ts, end_persian, end_status, hours,
    (SELECT count(*) FROM ptx WHERE ptx.code = po.code AND ptx.tx_ts BETWEEN po.s AND po.e) AS tx_count
FROM po
