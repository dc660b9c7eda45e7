SELECT * FROM (VALUES ('OPS_NORTH', 'NORTH'), ('OPS_SOUTH', 'SOUTH'), ('OPS_EAST', 'EAST')) AS listed(role, sees)
