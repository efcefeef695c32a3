WITH events AS (
  SELECT order_id, user_id, event_ts, lower(trim(event, E' \t\n\r\x0b\x0c')) AS kind, coalesce(amount_cents, 0) AS cents
  FROM (SELECT DISTINCT order_id, user_id, event, event_ts, amount_cents FROM order_event)
),
placed AS (
  SELECT DISTINCT ON (order_id) order_id, user_id, event_ts AS placed_at, cents AS amount_cents, event_ts + INTERVAL 30 MINUTE AS deadline
  FROM events WHERE kind = 'placed' ORDER BY order_id, event_ts, cents DESC, user_id
)
SELECT order_id, p.user_id, placed_at, amount_cents,
       coalesce(sum(cents) FILTER (kind = 'paid' AND event_ts <= deadline), 0) AS paid_cents
FROM placed p LEFT JOIN events e USING (order_id)
WHERE deadline <= (SELECT max(event_ts) FROM order_event)
GROUP BY order_id, p.user_id, placed_at, amount_cents
HAVING count(*) FILTER (kind = 'cancelled' AND event_ts <= deadline) = 0 AND paid_cents < amount_cents
