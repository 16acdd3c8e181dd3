-- 28 rows for each id that the emotion model saw, from its first run with a usable score.
-- uses: emotions
WITH usable AS (
    SELECT id, pair.label AS emotion, pair.score
    FROM (SELECT id, prediction_id, unnest(predictions) AS pair FROM emotion_predictions)
    WHERE pair.label IN (SELECT emotion FROM emotions) AND pair.score BETWEEN 0 AND 1
    QUALIFY prediction_id = min(prediction_id) OVER (PARTITION BY id))
SELECT id, emotion, place, max(score) AS score
FROM (SELECT id, unnest(range(1, 29)) AS place FROM (SELECT DISTINCT id FROM emotion_predictions))
JOIN emotions USING (place)
LEFT JOIN usable USING (id, emotion)
GROUP BY ALL
