-- uses: comments as texts, lexicon_sentiment
SELECT * FROM lexicon_sentiment
