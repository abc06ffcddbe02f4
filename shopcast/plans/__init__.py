"""Jobs over the project's tables. Every job takes (spark, data_folder) and returns a DataFrame."""
