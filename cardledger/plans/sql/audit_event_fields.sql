-- Source address and user agent from each audit payload, N/A when absent.
SELECT event_id, event_time, event_name, username,
  coalesce(json_extract_string(CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' THEN payload END,
                                   '$.sourceIPAddress'), 'N/A') AS source_ip,
  coalesce(json_extract_string(CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' THEN payload END,
                                   '$.userAgent'), 'N/A') AS user_agent
FROM audit_log
