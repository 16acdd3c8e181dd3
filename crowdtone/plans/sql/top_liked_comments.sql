-- uses: analysed
SELECT video_id, sentiment_label,
    (row_number() OVER (
        PARTITION BY video_id, sentiment_label ORDER BY like_count DESC NULLS LAST, id
    ))::INT AS rank,
    id, author, text, like_count, sentiment_score
FROM analysed WHERE sentiment_score IS NOT NULL QUALIFY rank <= 3
