-- The seeded status log: horizon snapshot plus all later readings, down codes collapsed.
WITH {{outage_chain}}
SELECT terminal_id, event_ts, final_status, status::INTEGER AS status, seed_rank = 0 AS is_seed, logged_at FROM st
