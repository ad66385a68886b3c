-- uses: matrix_cells, numbers
SELECT cell, n_cells, token IS NOT NULL AS is_number, value
FROM (SELECT cell, count(*) AS n_cells FROM matrix_cells GROUP BY cell) LEFT JOIN numbers ON token = cell
