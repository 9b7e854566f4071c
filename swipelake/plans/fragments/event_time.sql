-- The UTC time that `event_ts` spells.
CASE
    WHEN regexp_full_match(trim(event_ts), '\d{4}-\d\d-\d\d([T ]\d\d:\d\d:\d\d(\.\d{1,9})?)?')
        THEN TRY_CAST(trim(event_ts) AS TIMESTAMP)
    WHEN regexp_full_match(trim(event_ts), '\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d{1,9})?(Z|[+-]\d\d:?\d\d)')
        THEN timezone('UTC', TRY_CAST(trim(event_ts) AS TIMESTAMPTZ))
END
