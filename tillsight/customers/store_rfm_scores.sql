-- uses: population_scores
SELECT population AS store_id, * EXCLUDE (scope, population)
FROM population_scores
WHERE scope = 'store'
