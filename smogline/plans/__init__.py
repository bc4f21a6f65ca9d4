"""Jobs over whole tables: each function takes a session and a folder of tables and
returns the job's result as a DataFrame."""
