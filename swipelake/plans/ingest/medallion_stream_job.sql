WITH parsed AS $topic_parsed,
used AS (FROM parsed WHERE accepted)
FROM $layer_totals
