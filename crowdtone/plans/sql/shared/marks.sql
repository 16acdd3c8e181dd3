-- The dated events in UTC, with the ends of the two days on either side.
SELECT *, marked_at - INTERVAL 48 HOUR AS opens, marked_at + INTERVAL 48 HOUR AS closes
FROM (SELECT * REPLACE (timezone('UTC', marked_at) AS marked_at) FROM timeline_marks)
