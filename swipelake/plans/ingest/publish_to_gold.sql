WITH used AS (SELECT *, $event_time AS event_time FROM outgoing_payments WHERE txn_id IS NOT NULL)
SELECT * FROM $card_minutes WHERE window_end <= $watermark
