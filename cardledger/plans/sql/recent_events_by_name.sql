-- The 20 latest DeleteObject events in the 7 days up to 2025-07-01.
SELECT event_id, event_time, event_name, username FROM audit_log
WHERE event_name = 'DeleteObject'
  AND event_time BETWEEN TIMESTAMP '2025-06-24 00:00:00' AND TIMESTAMP '2025-07-01 00:00:00'
ORDER BY event_time DESC, event_id DESC LIMIT 20
