-- uses: unit_visits
SELECT root_id, visit_order, len(positions)::INT AS depth, parent_id, unit_id, unit_name
FROM unit_visits
