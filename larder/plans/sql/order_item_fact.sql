SELECT * EXCLUDE (vat_rate) FROM $priced_lines
