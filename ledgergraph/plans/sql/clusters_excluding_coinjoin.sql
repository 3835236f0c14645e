SELECT id, min(label) AS component FROM free_reach WHERE id IN (SELECT id FROM vertices) GROUP BY id
