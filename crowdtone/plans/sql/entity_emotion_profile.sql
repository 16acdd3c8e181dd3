-- uses: mentions, widen_emotions
SELECT entity_name, entity_type, most_relevant_emotion AS emotion, count(DISTINCT id) AS comments,
    count(DISTINCT id)
        / sum(count(DISTINCT id)) OVER (PARTITION BY entity_name, entity_type) AS share
FROM mentions JOIN widen_emotions USING (id)
WHERE most_relevant_emotion IS NOT NULL GROUP BY 1, 2, 3
