-- The tokens that are in the lexicon.
-- uses: sentence_tokens
SELECT * REPLACE (if(negated, -polarity, polarity) AS polarity)
FROM sentence_tokens JOIN lexicon USING (word)
