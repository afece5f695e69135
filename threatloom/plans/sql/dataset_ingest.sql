-- Valid data lines of uploaded tab-separated connection logs, typed and labelled.
WITH h AS (
  SELECT file_name, line_no AS h_no, string_split(line, chr(9))[2:] AS names,
         lead(line_no) OVER (PARTITION BY file_name ORDER BY line_no) AS h_end
  FROM conn_tsv_lines WHERE starts_with(line, '#fields')
),
d AS (
  SELECT l.file_name, l.line_no, string_split(l.line, chr(9)) AS vals, h.names
  FROM conn_tsv_lines l LEFT JOIN h
    ON l.file_name = h.file_name AND l.line_no > h.h_no AND (h.h_end IS NULL OR l.line_no < h.h_end)
  WHERE NOT starts_with(l.line, '#') AND trim(l.line) <> ''
),
r AS (
  SELECT file_name, line_no, vals, names,
         CASE WHEN list_position(names, 'ts') > 0 THEN vals[list_position(names, 'ts')] END AS r_ts,
         CASE WHEN list_position(names, 'uid') > 0 THEN vals[list_position(names, 'uid')] END AS r_uid,
         CASE WHEN list_position(names, 'id.orig_h') > 0 THEN vals[list_position(names, 'id.orig_h')] END AS r_id_orig_h,
         CASE WHEN list_position(names, 'id.orig_p') > 0 THEN vals[list_position(names, 'id.orig_p')] END AS r_id_orig_p,
         CASE WHEN list_position(names, 'id.resp_h') > 0 THEN vals[list_position(names, 'id.resp_h')] END AS r_id_resp_h,
         CASE WHEN list_position(names, 'id.resp_p') > 0 THEN vals[list_position(names, 'id.resp_p')] END AS r_id_resp_p,
         CASE WHEN list_position(names, 'proto') > 0 THEN vals[list_position(names, 'proto')] END AS r_proto,
         CASE WHEN list_position(names, 'service') > 0 THEN vals[list_position(names, 'service')] END AS r_service,
         CASE WHEN list_position(names, 'duration') > 0 THEN vals[list_position(names, 'duration')] END AS r_duration,
         CASE WHEN list_position(names, 'orig_bytes') > 0 THEN vals[list_position(names, 'orig_bytes')] END AS r_orig_bytes,
         CASE WHEN list_position(names, 'resp_bytes') > 0 THEN vals[list_position(names, 'resp_bytes')] END AS r_resp_bytes,
         CASE WHEN list_position(names, 'conn_state') > 0 THEN vals[list_position(names, 'conn_state')] END AS r_conn_state,
         CASE WHEN list_position(names, 'history') > 0 THEN vals[list_position(names, 'history')] END AS r_history
  FROM d
),
v AS (
  SELECT file_name, line_no, vals, names,
         CASE r_ts WHEN '-' THEN NULL WHEN '(empty)' THEN '' ELSE r_ts END AS v_ts,
         CASE r_uid WHEN '-' THEN NULL WHEN '(empty)' THEN '' ELSE r_uid END AS v_uid,
         CASE r_id_orig_h WHEN '-' THEN NULL WHEN '(empty)' THEN '' ELSE r_id_orig_h END AS v_id_orig_h,
         CASE r_id_orig_p WHEN '-' THEN NULL WHEN '(empty)' THEN '' ELSE r_id_orig_p END AS v_id_orig_p,
         CASE r_id_resp_h WHEN '-' THEN NULL WHEN '(empty)' THEN '' ELSE r_id_resp_h END AS v_id_resp_h,
         CASE r_id_resp_p WHEN '-' THEN NULL WHEN '(empty)' THEN '' ELSE r_id_resp_p END AS v_id_resp_p,
         CASE r_proto WHEN '-' THEN NULL WHEN '(empty)' THEN '' ELSE r_proto END AS v_proto,
         CASE r_service WHEN '-' THEN NULL WHEN '(empty)' THEN '' ELSE r_service END AS v_service,
         CASE r_duration WHEN '-' THEN NULL WHEN '(empty)' THEN '' ELSE r_duration END AS v_duration,
         CASE r_orig_bytes WHEN '-' THEN NULL WHEN '(empty)' THEN '' ELSE r_orig_bytes END AS v_orig_bytes,
         CASE r_resp_bytes WHEN '-' THEN NULL WHEN '(empty)' THEN '' ELSE r_resp_bytes END AS v_resp_bytes,
         CASE r_conn_state WHEN '-' THEN NULL WHEN '(empty)' THEN '' ELSE r_conn_state END AS v_conn_state,
         CASE r_history WHEN '-' THEN NULL WHEN '(empty)' THEN '' ELSE r_history END AS v_history
  FROM r
)
SELECT file_name, line_no, split_part(file_name, '/', 1) AS dataset,
       CASE WHEN split_part(file_name, '/', 1) = 'malicious' THEN 1 ELSE 0 END AS label,
       TRY_CAST(v_ts AS DOUBLE) AS ts, v_uid AS uid, v_id_orig_h AS id_orig_h, TRY_CAST(v_id_orig_p AS INTEGER) AS id_orig_p, v_id_resp_h AS id_resp_h, TRY_CAST(v_id_resp_p AS INTEGER) AS id_resp_p, v_proto AS proto, v_service AS service, TRY_CAST(v_duration AS DOUBLE) AS duration, TRY_CAST(v_orig_bytes AS BIGINT) AS orig_bytes, TRY_CAST(v_resp_bytes AS BIGINT) AS resp_bytes, v_conn_state AS conn_state, v_history AS history
FROM v
WHERE names IS NOT NULL AND len(vals) = len(names)
  AND (v_ts IS NULL OR regexp_full_match(v_ts, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')) AND (v_id_orig_p IS NULL OR (regexp_full_match(v_id_orig_p, '[+-]?[0-9]+') AND TRY_CAST(v_id_orig_p AS INTEGER) IS NOT NULL)) AND (v_id_resp_p IS NULL OR (regexp_full_match(v_id_resp_p, '[+-]?[0-9]+') AND TRY_CAST(v_id_resp_p AS INTEGER) IS NOT NULL)) AND (v_duration IS NULL OR regexp_full_match(v_duration, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')) AND (v_orig_bytes IS NULL OR (regexp_full_match(v_orig_bytes, '[+-]?[0-9]+') AND TRY_CAST(v_orig_bytes AS BIGINT) IS NOT NULL)) AND (v_resp_bytes IS NULL OR (regexp_full_match(v_resp_bytes, '[+-]?[0-9]+') AND TRY_CAST(v_resp_bytes AS BIGINT) IS NOT NULL))
