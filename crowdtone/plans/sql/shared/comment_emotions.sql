-- 28 rows for every comment, with the model's score if there is one.
-- uses: comments, widen_emotions
SELECT id, video_id, published_at, emotion, score, most_relevant_emotion
FROM (SELECT *, unnest(range(1, 29)) AS place FROM comments)
JOIN emotions USING (place)
LEFT JOIN emotion_scores USING (id, emotion)
LEFT JOIN widen_emotions USING (id)
