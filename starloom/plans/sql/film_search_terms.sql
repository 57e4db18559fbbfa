WITH t AS (
  SELECT film_id, regexp_extract_all(lower(concat_ws(' ', title, description)), '[\p{L}\p{Nd}]+') AS w FROM films),
e AS (SELECT film_id, unnest(w) AS term, unnest(generate_series(1, len(w))) AS pos FROM t)
SELECT film_id, term, CAST(list(pos ORDER BY pos) AS INTEGER[]) AS positions
FROM e WHERE term NOT IN ('a', 'an', 'and', 'about', 'in', 'near', 'of', 'the', 'to')
GROUP BY film_id, term
