-- Every model with each model that depends on it and the shortest distance. Only a cycle leads back to the model.
WITH RECURSIVE walks (ancestor, descendant, steps) AS (
    SELECT parent_name, model_name, 1 FROM model_refs
    UNION
    SELECT ancestor, model_name, steps + 1
    FROM walks JOIN model_refs ON parent_name = descendant
    WHERE steps < (SELECT count(*) FROM model_refs)
)
SELECT ancestor, descendant, min(steps) AS distance FROM walks GROUP BY ALL
