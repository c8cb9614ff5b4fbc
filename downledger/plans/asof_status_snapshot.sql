-- Every reading at each terminal's latest instant before the horizon.
SELECT r.terminal_id, r.reading_ts, r.final_status, r.logged_at
FROM status_reading r
WHERE r.reading_ts < TIMESTAMP '2021-03-21 00:00:00'
  AND r.reading_ts = (
      SELECT max(q.reading_ts) FROM status_reading q
      WHERE q.terminal_id = r.terminal_id AND q.reading_ts < TIMESTAMP '2021-03-21 00:00:00')
