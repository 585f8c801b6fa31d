SELECT column_name, cell, value, count(*) AS cells FROM export_cells WHERE kind = 'boolean' AND NOT missing GROUP BY ALL
