-- The 20 latest events of user root in the 7 days up to 2025-07-01.
SELECT event_id, event_time, event_name, username,
  coalesce(json_extract_string(CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' THEN payload END,
                                   '$.sourceIPAddress'), 'N/A') AS source_ip,
  coalesce(json_extract_string(CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' THEN payload END,
                                   '$.userAgent'), 'N/A') AS user_agent
FROM audit_log
WHERE username = 'root'
  AND event_time BETWEEN TIMESTAMP '2025-06-24 00:00:00' AND TIMESTAMP '2025-07-01 00:00:00'
ORDER BY event_time DESC, event_id DESC LIMIT 20
