-- The 28 emotions, numbered in the order of the table columns.
SELECT unnest(names) AS emotion, generate_subscripts(names, 1) AS place
FROM (SELECT [
    'neutral', 'approval', 'realization', 'disapproval', 'annoyance', 'disappointment',
    'admiration', 'anger', 'optimism', 'disgust', 'sadness', 'surprise', 'amusement', 'excitement',
    'embarrassment', 'confusion', 'fear', 'desire', 'caring', 'joy', 'curiosity', 'nervousness',
    'pride', 'relief', 'remorse', 'grief', 'gratitude', 'love'] AS names)
