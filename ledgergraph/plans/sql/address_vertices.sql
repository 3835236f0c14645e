SELECT id FROM vertices
