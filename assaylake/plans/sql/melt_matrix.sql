-- uses: matrix_cells
SELECT * EXCLUDE (exported_at) FROM matrix_cells
