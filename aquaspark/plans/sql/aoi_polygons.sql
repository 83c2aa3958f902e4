-- Closed rings from ordered vertices.
WITH pts AS (
  SELECT aoi_id, ring, list({'lon': lon, 'lat': lat} ORDER BY seq) AS v, count(*) AS n_points FROM aoi_vertices GROUP BY aoi_id, ring
)
SELECT aoi_id, ring, CASE WHEN v[1] = v[-1] THEN v ELSE list_append(v, v[1]) END AS vertices, n_points FROM pts
