-- Training lines without every copy of the first line.
SELECT line_no, line FROM training_lines
WHERE line <> (SELECT line FROM training_lines ORDER BY line_no LIMIT 1)
