WITH used AS $topic_timed
SELECT card_id, merchant, currency, amount,
    decline.txn_id AS declined_txn_id, decline.event_time AS declined_at,
    approval.txn_id AS approved_txn_id, approval.event_time AS approved_at
FROM used AS decline JOIN used AS approval USING (card_id, merchant, currency, amount)
WHERE decline.status = 'DECLINED' AND approval.status = 'APPROVED' AND decline.txn_id <> approval.txn_id
    AND approved_at > declined_at AND approved_at <= declined_at + INTERVAL 5 MINUTE
