-- Publishing narrows the counts and changes no value.
SELECT $silver_columns FROM ($daily_summary)
