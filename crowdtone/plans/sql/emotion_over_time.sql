-- uses: comment_emotions
SELECT published_at::DATE AS day, emotion, count(*) AS scored, avg(score) AS mean_score,
    count(*) FILTER (emotion = most_relevant_emotion) AS top_comments
FROM comment_emotions WHERE published_at IS NOT NULL AND score IS NOT NULL GROUP BY ALL
