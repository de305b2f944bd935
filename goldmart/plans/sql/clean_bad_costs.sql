SELECT prd_cost FROM s_prd WHERE prd_cost < 0 OR prd_cost IS NULL
