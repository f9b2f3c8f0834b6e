SELECT * FROM ${consolidated_report}
