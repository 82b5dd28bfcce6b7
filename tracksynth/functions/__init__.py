"""Column functions shared by the operators: keyed random draws and
trajectory-array helpers."""
