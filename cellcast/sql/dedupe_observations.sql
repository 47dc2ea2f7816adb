SELECT DISTINCT * FROM grid_observations
