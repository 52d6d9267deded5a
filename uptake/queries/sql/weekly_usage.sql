SELECT *, 'stats/usage/epel/' || org || '/' || version AS topic, TIMESTAMP '2024-02-01' AS ts
FROM hits_with_total
