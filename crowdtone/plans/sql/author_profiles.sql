-- uses: analysed
SELECT author, count(*) AS comments, count(DISTINCT video_id) AS videos,
    count(sentiment_score) AS scored, sum(coalesce(like_count, 0))::BIGINT AS likes,
    avg(sentiment_score) AS mean_score,
    min(published_at) AS first_published, max(published_at) AS last_published
FROM analysed WHERE author IS NOT NULL GROUP BY author
