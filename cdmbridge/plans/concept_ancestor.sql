-- Closure of valid 'Is a' edges between valid concepts: fewest and most edges on a simple path.
WITH RECURSIVE valid AS (SELECT concept_id FROM concept WHERE invalid_reason IS NULL),
e AS (SELECT DISTINCT concept_id_1 AS child, concept_id_2 AS parent FROM concept_relationship
      WHERE relationship_id = 'Is a' AND invalid_reason IS NULL
        AND concept_id_1 IN (SELECT concept_id FROM valid) AND concept_id_2 IN (SELECT concept_id FROM valid)),
walk(descendant, ancestor, visited) AS (
  SELECT child, parent, list_sort([child, parent]) FROM e WHERE child <> parent
  UNION
  SELECT w.descendant, e.parent, list_sort(list_append(w.visited, e.parent))
  FROM walk w JOIN e ON e.child = w.ancestor
  WHERE NOT list_contains(w.visited, e.parent))
SELECT ancestor AS ancestor_concept_id, descendant AS descendant_concept_id,
       CAST(MIN(len(visited) - 1) AS INTEGER) AS min_levels_of_separation,
       CAST(MAX(len(visited) - 1) AS INTEGER) AS max_levels_of_separation
FROM walk GROUP BY ancestor, descendant
UNION ALL
SELECT concept_id, concept_id, 0, 0 FROM valid
