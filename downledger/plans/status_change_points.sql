-- Change points of the seeded status log.
WITH {{outage_chain}}
SELECT terminal_id, event_ts, status::INTEGER AS status, seed_rank = 0 AS is_seed FROM cp
