-- The text of each delivery, with the delivery number as its id.
SELECT DISTINCT delivery_id AS id, text FROM video_comments
