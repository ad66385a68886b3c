SELECT pathway, count(*) AS annotation_count
FROM annotations
WHERE pathway <> ''
GROUP BY pathway
HAVING annotation_count >= 10
ORDER BY annotation_count DESC, pathway
