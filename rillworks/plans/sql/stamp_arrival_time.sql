-- Without the column stamped_at, which is the time of the run.
SELECT line_id, line FROM text_lines
