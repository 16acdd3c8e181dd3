-- uses: comments as texts, tokenized
SELECT id, scorable, coalesce(array_to_string(tokens, ' '), '') AS tokens,
    coalesce(array_to_string(keywords, ' '), '') AS filtered_tokens
FROM tokenized
