-- Source host and query name of every DNS row.
SELECT id_orig_h, query FROM dns_log
