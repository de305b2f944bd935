SELECT * FROM g_prod
