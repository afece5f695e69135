-- All four logs in one flat shape with UTC event times.
SELECT 'conn' AS logtype, make_timestamp(CAST(round(ts * 1000000) AS BIGINT)) AS event_time, uid AS key_id, uid,
       id_orig_h AS src, id_resp_h AS dst, id_resp_p AS dst_port, CAST(NULL AS VARCHAR) AS answers, dataset
FROM conn_log
UNION ALL
SELECT 'http', make_timestamp(CAST(round(ts * 1000000) AS BIGINT)), uid, uid, id_orig_h, id_resp_h, id_resp_p,
       NULL, dataset FROM http_log
UNION ALL
SELECT 'dns', make_timestamp(CAST(round(ts * 1000000) AS BIGINT)), uid, uid, id_orig_h, id_resp_h, id_resp_p,
       array_to_string(answers, ','), dataset FROM dns_log
UNION ALL
SELECT 'files', make_timestamp(CAST(round(ts * 1000000) AS BIGINT)), fuid, uid, tx_hosts[1], rx_hosts[1],
       NULL, NULL, dataset FROM files_log
