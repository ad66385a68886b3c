-- The numeric cells.
-- uses: matrix_cells, numbers
SELECT matrix_cells.* EXCLUDE (cell), value AS abundance FROM matrix_cells JOIN numbers ON token = cell
