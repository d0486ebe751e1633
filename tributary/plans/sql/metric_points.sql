SELECT msg_offset, 'event' AS measurement, r->>'req_path' AS http_event, r->>'_raw' AS _raw, r->>'_time' AS _time,
       r->>'req_method' AS req_method, r->>'req_path' AS req_path, r->>'req_proto' AS req_proto,
       r->>'req_flags' AS req_flags, r->>'resp_status' AS resp_status, r->>'resp_size' AS resp_size
FROM (SELECT msg_offset, CAST(decode(from_base64(decode(msg_value))) AS JSON) AS r
      FROM raw_messages WHERE topic = 'metric_records')
