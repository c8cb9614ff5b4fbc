-- Validity periods of chargeable contract requests with valid date texts.
WITH {{silent_and_periods}}
SELECT request_id, terminal_code, marketer_id, cs AS start_ts, ce AS end_ts FROM periods
