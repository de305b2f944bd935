SELECT * FROM g_cust
