WITH RECURSIVE tree AS (
    SELECT category_id, category_name, CAST(NULL AS VARCHAR) AS parent_category_name, [category_id] AS path
    FROM categories WHERE parent_category_id IS NULL
    UNION ALL
    SELECT c.category_id, c.category_name, t.category_name, list_append(t.path, c.category_id)
    FROM tree t JOIN categories c ON c.parent_category_id = t.category_id
), counted_for AS (SELECT unnest(path) AS category_id FROM tree JOIN products USING (category_id))
SELECT category_id, category_name, parent_category_name, path[1] AS root_category_id,
       CAST(len(path) - 1 AS INT) AS depth,
       (SELECT count(*) FROM counted_for c WHERE c.category_id = tree.category_id) AS product_count
FROM tree
WHERE len(path) > 1
