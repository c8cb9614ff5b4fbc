-- Qualifying outages (down at least 3 hours) per terminal, stated directly in SQL.
WITH {{outage_chain}}
SELECT * FROM outages
