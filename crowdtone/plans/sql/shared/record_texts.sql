-- The text of each topic record, with the offset as its id.
-- uses: parse_comments
SELECT record_offset AS id, text FROM parse_comments
