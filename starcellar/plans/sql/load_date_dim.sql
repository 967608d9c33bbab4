WITH sales AS ${increment}
SELECT * FROM ${merged_dates}
