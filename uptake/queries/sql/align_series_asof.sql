SELECT unnest(p.series), p.ts, p.value AS pulls, r.value AS rank, r.ts AS rank_ts
FROM (FROM current_points WHERE platform = 'dockerhub' AND field = 'pulls') p
LEFT JOIN (FROM current_points WHERE platform = 'distrowatch' AND field = 'rank') r
  ON r.host = p.host AND lower(r.org) = lower(p.org)
 AND r.ts BETWEEN p.ts - INTERVAL 48 HOURS AND p.ts
QUALIFY row_number() OVER (PARTITION BY p.series, p.ts ORDER BY r.ts DESC, r.seq DESC) = 1
