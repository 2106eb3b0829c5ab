-- The whole calendar after the inbox has been applied.
SELECT * EXCLUDE (seq) FROM {{updated_calendar}}
