SELECT txn_id, card_id, kafka_ts, concat_ws(
    ',',
    if(event_time IS NOT NULL, NULL, 'time'),
    if(card_id <> '', NULL, 'card'),
    if(isfinite(amount) AND amount > 0, NULL, 'amount'),
    if(currency IN ('INR', 'USD', 'EUR'), NULL, 'currency'),
    if(status IN ('APPROVED', 'DECLINED'), NULL, 'status'),
    if(lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180, NULL, 'place')
) AS failed_checks
FROM $history
WHERE failed_checks <> ''
