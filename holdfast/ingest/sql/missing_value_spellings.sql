SELECT column_name, cell, count(*) AS cells FROM export_cells WHERE missing GROUP BY ALL
