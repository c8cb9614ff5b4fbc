-- Transactions of the period at terminal codes with an outage.
WITH {{silent_and_periods}}
SELECT tx_ts, code AS terminal_code, tx_type, amount FROM ptx
