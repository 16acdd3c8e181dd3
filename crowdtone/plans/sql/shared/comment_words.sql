-- Every occurrence of a word that is no stop word.
-- uses: comments, comments as texts, tokenized
SELECT id, video_id, unnest(keywords) AS word FROM tokenized JOIN comments USING (id)
