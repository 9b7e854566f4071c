-- Windows of the table `used` that end at or before this time are closed.
SELECT max(event_time) - INTERVAL 5 MINUTE FROM used
