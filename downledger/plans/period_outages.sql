-- Outages of the billed period with their start clipped to the period start.
WITH {{silent_and_periods}}
SELECT terminal_id, code AS terminal_code, profile_name, s AS start_ts, s_persian AS start_persian,
    e AS end_ts, end_persian, end_status, hours
FROM po
