SELECT column_name, cell, value, count(*) AS cells FROM export_cells WHERE kind = 'date' AND NOT missing GROUP BY ALL
