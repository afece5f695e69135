-- Latest score and features per host from the append-only history.
-- include: _latest_hosts.sql
SELECT * FROM latest
