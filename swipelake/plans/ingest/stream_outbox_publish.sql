SELECT card_id AS key, * FROM outgoing_payments
