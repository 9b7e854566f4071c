SELECT event_time, card_id, amount, merchant, status FROM $topic_parsed WHERE accepted
