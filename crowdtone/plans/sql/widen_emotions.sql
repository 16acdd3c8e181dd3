-- uses: model_emotion_scores as emotion_scores, emotion_columns
SELECT * FROM emotion_columns
