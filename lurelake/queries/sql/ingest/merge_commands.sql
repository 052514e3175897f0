-- uses: build_commands
SELECT cmd_id AS stored_id, session_id, event_time, input_text FROM commands
UNION ALL
SELECT NULL, l.*
FROM build_commands l
ANTI JOIN commands c ON c.session_id = l.session_id AND c.event_time = l.event_time
                    AND left(c.input_text, 255) = left(l.input_text, 255)
