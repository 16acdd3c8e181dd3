-- One row per id from a relation emotion_scores (id, emotion, place, score) with 28 rows for each.
SELECT id, most_relevant_emotion,
    v[1] AS neutral, v[2] AS approval, v[3] AS realization, v[4] AS disapproval, v[5] AS annoyance,
    v[6] AS disappointment, v[7] AS admiration, v[8] AS anger, v[9] AS optimism, v[10] AS disgust,
    v[11] AS sadness, v[12] AS surprise, v[13] AS amusement, v[14] AS excitement,
    v[15] AS embarrassment, v[16] AS confusion, v[17] AS fear, v[18] AS desire, v[19] AS caring,
    v[20] AS joy, v[21] AS curiosity, v[22] AS nervousness, v[23] AS pride, v[24] AS relief,
    v[25] AS remorse, v[26] AS grief, v[27] AS gratitude, v[28] AS love
FROM (
    SELECT id, list(score ORDER BY place) AS v,
        first(emotion ORDER BY score DESC, place) FILTER (score >= 0) AS most_relevant_emotion
    FROM emotion_scores GROUP BY id)
