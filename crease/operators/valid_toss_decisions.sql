-- Match rows whose lower-cased decision is bat or field.
SELECT * FROM match_info WHERE lower(toss_name) IN ('bat', 'field')
