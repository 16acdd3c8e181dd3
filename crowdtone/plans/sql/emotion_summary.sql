-- uses: comment_emotions
SELECT video_id, emotion, count(score) AS scored, avg(score) AS mean_score,
    count(*) FILTER (emotion = most_relevant_emotion) AS top_comments,
    top_comments / nullif(count(most_relevant_emotion), 0) AS top_share
FROM comment_emotions GROUP BY video_id, emotion
