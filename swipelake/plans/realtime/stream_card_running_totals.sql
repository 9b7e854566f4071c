SELECT card_id, currency, count(*) AS txn_count, count(*) FILTER (status = 'DECLINED') AS declined_count,
    coalesce(sum(amount) FILTER (status = 'APPROVED'), 0) AS approved_amount, max(event_time) AS last_event_time
FROM $topic_parsed
WHERE accepted
GROUP BY ALL
