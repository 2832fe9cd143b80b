-- Works traced outwards from the ends of their chains; whatever is not reached runs in a ring.
WITH RECURSIVE links AS (
    SELECT work_id, min(nullif(linked_work_id, work_id)) AS link FROM works WHERE work_id IS NOT NULL GROUP BY work_id),
traced(work_id, root_id, hops, ending) AS (
    SELECT work_id, work_id, 0, if(link IS NULL, 'root', 'dangling')
    FROM links WHERE link IS NULL OR link NOT IN (SELECT work_id FROM links)
    UNION ALL
    SELECT l.work_id, root_id, hops + 1, ending FROM traced t JOIN links l ON l.link = t.work_id)
SELECT work_id, root_id, hops, coalesce(ending, 'ring') AS ending FROM links LEFT JOIN traced USING (work_id)
