-- The valid events with all their fields.
-- uses: decoded_lines
SELECT * FROM decoded_lines WHERE kind NOT IN ('malformed', 'invalid')
