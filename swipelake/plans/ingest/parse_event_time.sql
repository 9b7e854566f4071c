SELECT txn_id, event_ts, $event_time AS event_time FROM outgoing_payments
