WITH charted AS (
    FROM daily_closes WHERE day BETWEEN DATE '2023-11-20' AND DATE '2024-01-14'
), grid AS (
    SELECT series, field, min(day) + unnest(range(max(day) - min(day) + 1))::INT AS day
    FROM charted
    GROUP BY series, field
)
SELECT unnest(grid.series), grid.field, grid.day, earlier.day = grid.day AS observed,
       earlier.close AS carried,
       earlier.close + (later.close - earlier.close) * (grid.day - earlier.day)
           / greatest(later.day - earlier.day, 1) AS interpolated
FROM grid
ASOF JOIN charted earlier
  ON earlier.series = grid.series AND earlier.field = grid.field AND earlier.day <= grid.day
ASOF JOIN charted later
  ON later.series = grid.series AND later.field = grid.field AND later.day >= grid.day
