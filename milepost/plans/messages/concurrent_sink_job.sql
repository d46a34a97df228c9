SELECT message_id, payload, count(*) AS deliveries
FROM outbox
WHERE payload IS NOT NULL
GROUP BY message_id, payload
