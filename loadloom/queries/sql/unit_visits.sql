-- Every visit of the depth-first walk from each building, with all columns of the visited item.
WITH RECURSIVE items AS (
    SELECT *, split(links.drilldown.href, '/')[-1] AS target FROM unit_listings
), walk AS (
    SELECT parent_id AS root_id, [parent_id] AS trail, [list_position] AS positions, items.*
    FROM items WHERE starts_with(parent_id, 'bld-')
    UNION ALL
    SELECT root_id, trail || [i.parent_id], positions || [i.list_position], i.*
    FROM walk w JOIN items i ON i.parent_id = w.target
    WHERE w.target NOT IN ('', w.unit_id) AND NOT list_contains(trail, w.target)
)
SELECT *, row_number() OVER (PARTITION BY root_id ORDER BY positions) AS visit_order FROM walk
