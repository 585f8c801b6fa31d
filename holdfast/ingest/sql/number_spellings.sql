SELECT column_name, cell, value, invalid, count(*) AS cells
FROM export_cells
WHERE is_number AND NOT missing
GROUP BY ALL
