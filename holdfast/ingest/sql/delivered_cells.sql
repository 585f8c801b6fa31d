SELECT file_id, column_name, cell FROM export_cells
