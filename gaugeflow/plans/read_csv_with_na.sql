-- read_csv_with_na: expected result, as DuckDB SQL over the gauge tables.
SELECT * FROM daily_values
