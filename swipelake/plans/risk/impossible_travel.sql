-- The distance is the angle between two unit vectors, taken from the straight line that joins them.
WITH located AS (
    SELECT *, [cos(radians(lat)) * cos(radians(lon)), cos(radians(lat)) * sin(radians(lon)), sin(radians(lat))] AS place
    FROM $payments
    WHERE card_id IS NOT NULL AND event_time IS NOT NULL
        AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 AND NOT (lat = 0 AND lon = 0)
)
SELECT txn_id, card_id, event_time, lag(txn_id) OVER card AS previous_txn_id,
    2 * 6371 * asin(least(list_distance(place, coalesce(lag(place) OVER card, place)) / 2, 1)) AS distance_km,
    (epoch_us(event_time) - epoch_us(lag(event_time) OVER card)) / 1e6 AS seconds_apart
FROM located
WINDOW card AS (PARTITION BY card_id ORDER BY event_time, txn_id)
QUALIFY distance_km > 100 AND distance_km > 900 * seconds_apart / 3600
