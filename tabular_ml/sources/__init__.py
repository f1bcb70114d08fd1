"""Reading the churn tables, parsing delivered CSV lines, and the CSV and report sinks."""
