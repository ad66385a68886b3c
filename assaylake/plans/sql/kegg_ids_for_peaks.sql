SELECT DISTINCT kegg_id
FROM annotations
WHERE peak_id IN ('negH_118.0412_3.1', 'negH_142.0937_6.8', 'negH_157.0261_2.6', 'negH_157.0261_4.9')
