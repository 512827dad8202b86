"""DuckDB reference queries for the ``boosting`` jobs that do not train a model."""

_TREE_TRAVERSAL = """
WITH RECURSIVE
cells AS (
    FROM stored_matrix UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS('^f[0-9]+$')))),
usable AS (
    FROM stored_models WHERE list_has_all((SELECT list(DISTINCT feature) FROM cells), features)),
nodes AS (
    SELECT DISTINCT t.*, features[slot + 1] AS feature, clean_inputs,
           slot IS NULL OR threshold IS NULL AS is_leaf
    FROM stored_trees t JOIN usable USING (model)),
inputs AS (
    SELECT row_id, feature, clean_inputs,
           CASE WHEN x IS NULL OR isnan(x) THEN if(clean_inputs, 0, NULL)
                WHEN isinf(x) AND clean_inputs THEN sign(x) * 1e6
                ELSE x END AS x
    FROM cells, (VALUES (true), (false)) AS modes(clean_inputs)),
walk AS (
    SELECT model, tree, node, row_id FROM nodes, stored_matrix WHERE node = 1
    UNION ALL
    SELECT model, tree, 2 * node + if(coalesce(x <= threshold, missing_left), 0, 1), row_id
    FROM walk JOIN nodes USING (model, tree, node) JOIN inputs USING (row_id, feature, clean_inputs)
    WHERE NOT is_leaf),
added AS (
    SELECT model, row_id, sum(value) AS seats
    FROM walk JOIN nodes USING (model, tree, node) WHERE is_leaf GROUP BY ALL)"""

STORED_MODEL_SCORES = f"""{_TREE_TRAVERSAL}
SELECT model, row_id, base + coalesce(seats, 0) AS prediction,
       round_even(greatest(prediction, 0), 0)::BIGINT AS published
FROM (SELECT model, base, row_id FROM usable, stored_matrix)
LEFT JOIN added USING (model, row_id)"""

FEATURE_CONTRIBUTIONS = f"""{_TREE_TRAVERSAL},
steps AS (
    SELECT model, tree, child.node, parent.feature, child.value - parent.value AS credit
    FROM (SELECT *, node // 2 AS above FROM nodes) child
    JOIN (SELECT *, node AS above FROM nodes) parent USING (model, tree, above)),
placed AS (
    SELECT model, row_id, feature, sum(credit) AS contribution,
           row_number() OVER (
               PARTITION BY model, row_id ORDER BY abs(contribution) DESC, feature)::INT AS place
    FROM walk JOIN steps USING (model, tree, node)
    GROUP BY model, row_id, feature HAVING contribution != 0),
roots AS (SELECT model, sum(value) AS at_roots FROM nodes WHERE node = 1 GROUP BY model)
SELECT model, row_id, place, feature, contribution, base + at_roots AS baseline,
       sum(if(place > 5, contribution, 0)) OVER (PARTITION BY model, row_id) AS rest,
       base + seats AS prediction
FROM placed JOIN added USING (model, row_id) JOIN roots USING (model) JOIN usable USING (model)
QUALIFY place <= 5"""
