-- Every comment with its answer, if it has one.
-- uses: comments, analyses
SELECT *, published_at::DATE AS day, date_trunc('week', published_at)::DATE AS week
FROM comments LEFT JOIN analyses USING (id)
